-- needs: bike_counts dim_station
SELECT station_id, station_name, capacity, observed_at_utc, num_bikes_available,
    num_docks_available,
       CASE WHEN capacity > 0 THEN num_bikes_available / capacity END AS fill_ratio,
       CASE WHEN fill_ratio <= 0.1 THEN 'CRITICAL_EMPTY' WHEN fill_ratio <= 0.25
           THEN 'LOW_AVAILABILITY'
            WHEN fill_ratio < 0.9 THEN 'NORMAL' WHEN fill_ratio >= 0.9 THEN 'NEAR_CAPACITY'
       END AS station_status
FROM dim_station LEFT JOIN (FROM bike_counts WHERE next_at IS NULL) USING (station_id)
WHERE is_current
