-- needs: latest_readings
SELECT *,
       lag(observed_at_utc) OVER station AS previous_at,
       lead(observed_at_utc) OVER station AS next_at,
       lag(num_bikes_available) OVER station AS previous_bikes,
       lag(num_bikes_disabled) OVER station AS previous_disabled
FROM latest_readings
WHERE station_id IS NOT NULL AND observed_at_utc IS NOT NULL AND num_bikes_available IS NOT NULL
WINDOW station AS (PARTITION BY station_id ORDER BY observed_at_utc)
