-- needs: stg_trips
SELECT *, rank() OVER (ORDER BY trips DESC)::INT AS day_rank,
       sum(trips) OVER (ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING) / 7
           AS trailing_week_mean
FROM (
    SELECT started_at::DATE AS local_date, count(*) AS trips,
           count(DISTINCT start_station_id) FILTER (start_station_id <> '') AS stations_used
    FROM stg_trips WHERE started_at IS NOT NULL GROUP BY ALL
)
