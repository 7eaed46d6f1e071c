-- Every bronze reading with its observation time and its lag.
SELECT *,
       CASE WHEN last_reported BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(last_reported * 1000000) END AS observed_at_utc,
       (floor(epoch(_ingested_at)) - epoch(observed_at_utc)) / 60 AS lag_minutes
FROM bronze_station_status
