-- needs: stg_trips
WITH months AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start, member_casual AS member_type,
           count(*) AS trips
    FROM stg_trips WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT months.*, coalesce(earlier.trips, 0) AS previous_trips,
       (months.trips - earlier.trips) / earlier.trips AS growth_rate
FROM months LEFT JOIN months AS earlier
  ON earlier.month_start + INTERVAL 1 MONTH = months.month_start
 AND earlier.member_type IS NOT DISTINCT FROM months.member_type
