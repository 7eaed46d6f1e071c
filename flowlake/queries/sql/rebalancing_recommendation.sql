-- needs: bike_counts dim_station baselines
WITH counts AS (
    SELECT station_id, run_at, timezone('America/New_York', timezone('UTC', run_at)) AS wall_time,
           arg_max(num_bikes_available, observed_at_utc) AS bikes_available
    FROM generate_series(TIMESTAMP '2025-03-22 04:00:00', TIMESTAMP '2025-03-29', INTERVAL 1 HOUR)
        AS runs(run_at)
    JOIN bike_counts ON observed_at_utc BETWEEN run_at - INTERVAL 1 HOUR AND run_at
    GROUP BY ALL
)
SELECT counts.station_id, run_at, bikes_available, capacity,
       coalesce(expected_net_flow, 0) AS expected_demand, bikes_available / capacity AS fill_ratio,
       (bikes_available + expected_demand) / capacity AS projected_ratio,
       abs(projected_ratio - 0.5) * capacity
           * if(hour(wall_time) IN (7, 8, 9, 16, 17, 18, 19), 2, 1)
           AS priority_score,
       CASE WHEN projected_ratio < 0.25 THEN 'REDISTRIBUTE_BIKES'
            WHEN projected_ratio > 0.75 THEN 'REMOVE_BIKES' ELSE 'NONE' END AS action
FROM counts
JOIN dim_station USING (station_id)
LEFT JOIN baselines ON training_only AND baselines.station_id = counts.station_id
 AND day_of_week = dayofweek(wall_time) AND local_hour = hour(wall_time)
WHERE is_current AND capacity > 0
