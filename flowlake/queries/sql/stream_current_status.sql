-- needs: stg_station_status dim_station
WITH latest AS (
    SELECT *, CASE WHEN capacity > 0 THEN num_bikes_available / capacity END AS fill
    FROM stg_station_status LEFT JOIN (FROM dim_station WHERE is_current) USING (station_id)
    WHERE station_id IS NOT NULL
    QUALIFY observed_at_utc = max(observed_at_utc) OVER (PARTITION BY station_id)
)
SELECT station_id, observed_at_utc, num_bikes_available, num_docks_available, is_renting,
       CASE WHEN fill <= 0.1 THEN 'CRITICAL_EMPTY' WHEN fill <= 0.25 THEN 'LOW_AVAILABILITY'
            WHEN fill < 0.9 THEN 'NORMAL' WHEN fill >= 0.9 THEN 'NEAR_CAPACITY'
                END AS station_status
FROM latest
