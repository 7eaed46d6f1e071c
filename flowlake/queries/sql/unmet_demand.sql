-- needs: bike_counts demand_baseline
WITH spans AS (
    SELECT *, least(next_at, observed_at_utc + INTERVAL 1 HOUR) AS holds_until,
           date_trunc('hour', observed_at_utc) + to_hours(unnest([0, 1])) AS hour_utc
    FROM bike_counts
), parts AS (
    SELECT *, date_diff('second', greatest(observed_at_utc, hour_utc),
                        least(holds_until, hour_utc + INTERVAL 1 HOUR)) AS held
    FROM spans
), hours AS (
    SELECT station_id, hour_utc,
           coalesce(sum(held) FILTER (num_bikes_available <= 0), 0)::BIGINT AS empty_seconds,
           coalesce(sum(held) FILTER (num_docks_available <= 0), 0)::BIGINT AS full_seconds,
           timezone('America/New_York', timezone('UTC', hour_utc)) AS wall_time
    FROM parts WHERE held > 0 GROUP BY station_id, hour_utc
)
SELECT hours.station_id, hour_utc, empty_seconds, full_seconds,
       coalesce(departures / days * empty_seconds / 3600, 0) AS lost_rentals,
       coalesce(arrivals / days * full_seconds / 3600, 0) AS lost_returns
FROM hours LEFT JOIN demand_baseline AS usual
  ON usual.station_id = hours.station_id
 AND day_of_week = dayofweek(wall_time) AND local_hour = hour(wall_time)
WHERE empty_seconds > 0 OR full_seconds > 0
