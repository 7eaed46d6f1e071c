-- Both ends of every trip that have a code, with the station that the code now means.
-- needs: stg_trips station_codes
SELECT * FROM (
    SELECT ride_id, start_station_id AS code, started_at AS at_local, started_at_utc AS at_utc,
           start_station_name AS name, start_lat AS at_lat, start_lng AS at_lng, -1 AS change
    FROM stg_trips
    UNION ALL
    SELECT ride_id, end_station_id, ended_at, ended_at_utc, end_station_name, end_lat, end_lng, 1
    FROM stg_trips
) LEFT JOIN station_codes USING (code)
WHERE code <> ''
