-- A run's mark is the latest start that any earlier run saw.
-- needs: monthly_trip_facts
WITH marks AS (
    SELECT run_month, max(max(started_at_utc)) OVER (
               ORDER BY run_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS mark
    FROM monthly_trip_facts GROUP BY run_month
)
SELECT * EXCLUDE (is_delivered, mark) FROM monthly_trip_facts JOIN marks USING (run_month)
WHERE mark IS NULL OR started_at_utc > mark
QUALIFY run_month = max(run_month) OVER (PARTITION BY ride_id)
