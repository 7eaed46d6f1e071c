-- needs: stg_trips stg_station_status
WITH trips AS (
    SELECT count(ride_id) - count(DISTINCT ride_id) AS ride_id_unique,
           count(*) - count(ride_id) AS ride_id_not_null,
           count(*) - count(started_at) AS started_at_not_null,
           count(*) - count(ended_at) AS ended_at_not_null,
           count(*) FILTER (ended_at <= started_at) AS ends_after_start,
           count(DISTINCT rideable_type)
               FILTER (rideable_type NOT IN ('classic_bike', 'electric_bike'))
               AS rideable_type_accepted,
           count(DISTINCT member_casual) FILTER (member_casual NOT IN ('member', 'casual'))
               AS member_casual_accepted
    FROM stg_trips
), readings AS (
    SELECT count(*) - count(station_id) AS station_id_not_null,
           count(*) - count(observed_at_utc) AS observed_at_not_null,
           count(*) FILTER (num_bikes_available < 0) AS bikes_not_negative
    FROM stg_station_status
)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (FROM trips POSITIONAL JOIN readings) UNPIVOT (failures FOR check_name IN (*))
