-- needs: monthly_trip_facts
SELECT * EXCLUDE (is_delivered) FROM monthly_trip_facts
WHERE is_delivered
QUALIFY run_month = max(run_month) OVER (PARTITION BY ride_id)
