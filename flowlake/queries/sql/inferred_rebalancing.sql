-- needs: trip_ends bike_counts
WITH steps AS (
    SELECT reading.station_id, previous_at AS from_utc, observed_at_utc AS to_utc,
           num_bikes_available - previous_bikes AS observed_delta,
           coalesce(sum(change), 0)::BIGINT AS trip_delta,
           num_bikes_disabled - previous_disabled AS disabled_delta
    FROM bike_counts AS reading
    LEFT JOIN trip_ends ON trip_ends.station_id = reading.station_id
     AND date_trunc('second', at_utc) > previous_at
     AND date_trunc('second', at_utc) <= observed_at_utc
    WHERE observed_at_utc <= previous_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT * EXCLUDE (disabled_delta), observed_delta - trip_delta AS unexplained_delta,
       if(unexplained_delta > 0, 'delivery', 'pickup') AS kind, disabled_delta
FROM steps WHERE abs(unexplained_delta) >= 5
