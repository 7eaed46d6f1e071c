-- needs: measured_trips
WITH hours AS (
    SELECT date_trunc('hour', started_at_utc) AS hour_utc, trip_duration_sec,
           timezone('America/New_York', timezone('UTC', hour_utc)) AS wall_time
    FROM measured_trips WHERE started_at IS NOT NULL
)
SELECT hour_utc, wall_time::DATE AS local_date, hour(wall_time)::INT AS local_hour,
       count(*) AS trips, avg(trip_duration_sec) AS mean_duration_sec
FROM hours GROUP BY ALL
