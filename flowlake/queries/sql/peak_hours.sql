-- needs: stg_trips
SELECT *, trips / sum(trips) OVER (PARTITION BY day_of_week) AS share,
       rank() OVER (PARTITION BY day_of_week ORDER BY trips DESC)::INT AS peak_rank
FROM (
    SELECT dayofweek(started_at)::INT AS day_of_week, hour(started_at)::INT AS local_hour,
           count(*) AS trips
    FROM stg_trips WHERE started_at IS NOT NULL GROUP BY ALL
)
