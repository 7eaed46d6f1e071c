-- needs: dim_station dim_date small_dimensions
WITH keys AS (
    SELECT 'dim_station' AS model, 'station_key' AS column_name, station_key AS value
    FROM dim_station
    UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_date', 'date_day', date_day::VARCHAR FROM dim_date
    UNION ALL SELECT dimension, replace(dimension[5:], 'time', 'time_key'), dim_value
              FROM small_dimensions
), checked(model, column_name) AS (
    VALUES ('dim_station', 'station_key'), ('dim_date', 'date_key'), ('dim_date', 'date_day'),
           ('dim_time', 'time_key'), ('dim_member_type', 'member_type'),
           ('dim_rideable_type', 'rideable_type')
), counted AS (
    SELECT model, column_name, value, count(keys.model) AS times
    FROM checked LEFT JOIN keys USING (model, column_name) GROUP BY ALL
), results AS (
    SELECT model, column_name, 'unique' AS rule, count(value) FILTER (times > 1) AS failures
    FROM counted GROUP BY ALL
    UNION ALL SELECT model, column_name, 'not_null', max(if(value IS NULL, times, 0))
              FROM counted GROUP BY ALL
    UNION ALL SELECT 'dim_station', 'station_id', 'not_null', count(*) - count(station_id)
              FROM dim_station
    UNION ALL SELECT 'dim_station', 'short_name', 'not_null', count(*) - count(short_name)
              FROM dim_station
    UNION ALL SELECT 'dim_station', 'station_id', 'one_current', count(*)
              FROM (SELECT 1 FROM dim_station WHERE is_current
                  GROUP BY station_id HAVING count(*) > 1)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM results
