SELECT checked_at, _ingested_at AS last_loaded_at,
       (epoch_us(checked_at) - epoch_us(_ingested_at)) / 60e6 AS age_minutes,
       CASE WHEN age_minutes IS NULL OR age_minutes > 60 THEN 'error'
            WHEN age_minutes > 15 THEN 'warn' ELSE 'pass' END AS status
FROM generate_series(TIMESTAMP '2025-03-22', TIMESTAMP '2025-03-29 02:00:00', INTERVAL 2 MINUTE)
    AS checks(checked_at)
ASOF LEFT JOIN bronze_station_status ON checked_at >= _ingested_at
