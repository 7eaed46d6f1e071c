-- needs: latest_readings dim_station
SELECT station_key, station_id, observed_at_utc,
       strftime(observed_at_utc, '%Y%m%d')::INT AS date_key, hour(observed_at_utc) AS time_key,
       num_bikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       COLUMNS('^is_.*') = 1, num_ebikes_available,
       (epoch(observed_at_utc) - lag(epoch(observed_at_utc)) OVER station) / 60 AS gap_minutes,
       _ingested_at, _batch_id, lag_minutes AS ingestion_lag_minutes
FROM latest_readings
LEFT JOIN (SELECT station_id, station_key FROM dim_station WHERE is_current) USING (station_id)
WINDOW station AS (PARTITION BY station_id ORDER BY observed_at_utc)
