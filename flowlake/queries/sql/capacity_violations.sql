-- needs: latest_readings dim_station
SELECT station_id, observed_at_utc, num_bikes_available, capacity
FROM latest_readings JOIN dim_station USING (station_id)
WHERE is_current AND num_bikes_available NOT BETWEEN 0 AND capacity
