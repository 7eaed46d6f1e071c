-- needs: trip_ends
SELECT ride_id, if(change < 0, 'bike_rented', 'bike_returned') AS event_type, code,
       at_utc AS event_at_utc,
       sum(change) OVER (PARTITION BY code ORDER BY at_utc, change DESC,
           ride_id NULLS FIRST)::BIGINT
           AS balance
FROM trip_ends WHERE at_utc IS NOT NULL
