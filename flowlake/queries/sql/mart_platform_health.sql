-- needs: check_run_summary latest_readings stg_trips
WITH last_run AS (
    SELECT * FROM check_run_summary ORDER BY recorded_at DESC, invocation_id DESC LIMIT 1
), recent AS (
    SELECT quantile_cont(lag_minutes, 0.95) AS p95_ingestion_lag_minutes,
           max(lag_minutes) AS max_ingestion_lag_minutes, count(*) AS station_observations_last_hour
    FROM latest_readings WHERE observed_at_utc >= TIMESTAMP '2025-03-28 23:00:00'
)
SELECT invocation_id, TIMESTAMP '2025-03-29' AS recorded_at, coalesce(COLUMNS('^tests_.*'), 0),
       test_error_rate, recent.*, (SELECT count(*) FROM stg_trips) AS trips_total,
       (SELECT count(*) FROM latest_readings) AS station_observations_total
FROM recent LEFT JOIN last_run ON true
