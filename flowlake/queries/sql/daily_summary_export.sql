-- needs: measured_trips latest_readings
SELECT day_utc, count(copy) AS trips, avg(trip_duration_sec) AS mean_duration_sec,
       count(lag_minutes) AS readings, count(DISTINCT station_id) AS stations_reporting,
       count(*) FILTER (lag_minutes >= 5) AS late_readings,
       count(*) FILTER (status IN ('error', 'fail')) AS tests_failed
FROM (
    SELECT trip_date AS day_utc, copy, trip_duration_sec FROM measured_trips
    UNION ALL BY NAME
    SELECT observed_at_utc::DATE AS day_utc, station_id, lag_minutes FROM latest_readings
    UNION ALL BY NAME
    SELECT recorded_at::DATE AS day_utc, status FROM test_results
)
WHERE day_utc IS NOT NULL GROUP BY day_utc
