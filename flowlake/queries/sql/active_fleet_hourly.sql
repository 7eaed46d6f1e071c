-- needs: bike_counts
SELECT date_trunc('hour', observed_at_utc) AS hour_utc, count(*) AS stations,
       sum(num_bikes_available)::BIGINT AS bikes_available,
       sum(coalesce(num_ebikes_available, 0))::BIGINT AS ebikes_available,
       sum(coalesce(num_bikes_disabled, 0))::BIGINT AS bikes_disabled,
       count(*) FILTER (num_bikes_available <= 0) AS empty_stations,
       count(*) FILTER (num_docks_available <= 0) AS full_stations
FROM bike_counts
WHERE date_trunc('hour', next_at) IS DISTINCT FROM date_trunc('hour', observed_at_utc)
GROUP BY ALL
