-- needs: trip_ends bike_counts
WITH moved AS (
    SELECT station_id, date_trunc('hour', at_utc) AS hour_utc,
           count(*) FILTER (change < 0) AS went, count(*) FILTER (change > 0) AS came
    FROM trip_ends WHERE station_id IS NOT NULL AND at_utc IS NOT NULL GROUP BY ALL
), observed AS (
    SELECT station_id, date_trunc('hour', observed_at_utc) AS hour_utc,
           last(num_bikes_available ORDER BY observed_at_utc)
               - first(previous_bikes ORDER BY observed_at_utc) AS net_flow_observed,
           bool_or(observed_at_utc > previous_at + INTERVAL 1 HOUR) AS after_silence
    FROM bike_counts GROUP BY ALL
)
SELECT station_id, hour_utc, coalesce(went, 0) AS trips_out, coalesce(came, 0) AS trips_in,
       trips_in - trips_out AS net_flow_trips, net_flow_observed,
       net_flow_observed - net_flow_trips AS unexplained_delta,
       CASE WHEN net_flow_observed IS NOT NULL THEN after_silence END AS has_gap
FROM moved FULL JOIN observed USING (station_id, hour_utc)
