-- needs: bike_counts dim_station
WITH spans AS (
    SELECT *, least(next_at, observed_at_utc + INTERVAL 1 HOUR) AS holds_until,
           observed_at_utc::DATE + unnest([0, 1]) AS day_utc
    FROM bike_counts
), parts AS (
    SELECT *, date_diff('second', greatest(observed_at_utc, day_utc),
        least(holds_until, day_utc + 1))
                  AS held
    FROM spans
)
SELECT station_id, day_utc, sum(held)::BIGINT AS covered_seconds,
       coalesce(sum(held) FILTER (num_bikes_available <= 0), 0)::BIGINT AS empty_seconds,
       coalesce(sum(held) FILTER (num_docks_available <= 0), 0)::BIGINT AS full_seconds,
       sum(held * num_bikes_available) / sum(held) AS mean_bikes,
       mean_bikes / max(capacity) AS occupancy
FROM parts LEFT JOIN (FROM dim_station WHERE is_current AND capacity > 0) USING (station_id)
WHERE held > 0 GROUP BY station_id, day_utc
