-- needs: timed_readings
SELECT * FROM timed_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at_utc
    ORDER BY _ingested_at DESC, num_bikes_available DESC, num_bikes_disabled DESC,
             num_docks_available DESC, num_docks_disabled DESC, is_installed DESC, is_renting DESC,
             is_returning DESC, num_ebikes_available DESC, _batch_id DESC
) = 1
