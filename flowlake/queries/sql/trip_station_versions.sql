-- needs: stg_trips dim_station
WITH ends AS (
    SELECT ride_id, 'start' AS side, start_station_id AS code, started_at_utc AS at_utc
    FROM stg_trips
    UNION ALL SELECT ride_id, 'end', end_station_id, ended_at_utc FROM stg_trips
), versions AS (
    SELECT * FROM ends
    LEFT JOIN dim_station ON short_name = code AND code <> '' AND valid_from <= at_utc
                         AND coalesce(valid_to, 'infinity') > at_utc
    QUALIFY row_number()
        OVER (PARTITION BY ride_id, side ORDER BY valid_from DESC, station_id DESC) = 1
)
SELECT ride_id,
       max(station_key) FILTER (side = 'start') AS start_station_key,
       max(capacity) FILTER (side = 'start') AS start_capacity,
       max(station_key) FILTER (side = 'end') AS end_station_key,
       max(capacity) FILTER (side = 'end') AS end_capacity
FROM versions GROUP BY ride_id
