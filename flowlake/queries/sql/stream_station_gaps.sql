-- needs: fct_station_status
SELECT station_id, observed_at_utc, num_bikes_available, gap_minutes, ingestion_lag_minutes
FROM fct_station_status WHERE station_id IS NOT NULL AND observed_at_utc IS NOT NULL
