-- needs: baselines
WITH grid AS (
    SELECT station_id, TIMESTAMP '2025-03-22' + to_hours(unnest(range(240))) AS hour_local
    FROM (SELECT DISTINCT station_id FROM baselines WHERE training_only)
), actual AS (
    SELECT station_id, date_trunc('hour', at_local) AS hour_local, sum(change) AS net
    FROM trip_ends GROUP BY ALL
)
SELECT grid.station_id, hour_local, coalesce(net, 0)::BIGINT AS actual_net_flow,
       coalesce(expected_net_flow, 0) AS forecast, abs(actual_net_flow - forecast) AS abs_error
FROM grid
LEFT JOIN actual USING (station_id, hour_local)
LEFT JOIN baselines ON training_only AND baselines.station_id = grid.station_id
 AND day_of_week = dayofweek(hour_local) AND local_hour = hour(hour_local)
