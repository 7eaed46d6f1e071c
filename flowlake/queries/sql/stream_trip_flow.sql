-- needs: trip_ends
SELECT code, date_trunc('hour', at_utc) AS hour_utc,
       count(*) FILTER (change < 0) AS trips_out, count(*) FILTER (change > 0) AS trips_in
FROM trip_ends WHERE at_utc IS NOT NULL GROUP BY ALL
