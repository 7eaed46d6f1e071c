-- needs: fct_trip fct_station_status capacity_violations
WITH trips AS (
    SELECT count(ride_id) - count(DISTINCT ride_id) AS ride_id_unique,
           count(*) - count(ride_id) AS ride_id_not_null,
           count(start_station_key)
               FILTER (start_station_key NOT IN (SELECT station_key FROM dim_station))
               AS start_station_known,
           count(end_station_key)
               FILTER (end_station_key NOT IN (SELECT station_key FROM dim_station))
               AS end_station_known,
           count(*) FILTER (trip_duration_sec < 60 OR trip_duration_sec > 86400)
               AS duration_in_range
    FROM fct_trip
), readings AS (
    SELECT count(*) - count(station_id) AS station_id_not_null,
           count(*) - count(observed_at_utc) AS observed_at_not_null,
           count(*) FILTER (ingestion_lag_minutes < 0) AS lag_not_negative,
           (SELECT count(*) FROM capacity_violations) AS within_capacity
    FROM fct_station_status
)
SELECT check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'duration_in_range' THEN 'warn'
            ELSE 'fail' END AS status
FROM (FROM trips POSITIONAL JOIN readings) UNPIVOT (failures FOR check_name IN (*))
