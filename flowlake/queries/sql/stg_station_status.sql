-- needs: latest_readings
SELECT station_id, observed_at_utc,
       num_bikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       COLUMNS('^is_.*') = 1, num_ebikes_available, _ingested_at, _batch_id
FROM latest_readings
