-- needs: station_status_current demand_baseline
WITH RECURSIVE steps AS (
    SELECT step, timezone('America/New_York', TIMESTAMPTZ '2025-03-29 00:00:00+00' + to_hours(step))
                     AS wall_time
    FROM range(24) AS hours(step)
), stocks AS (
    SELECT station_id, capacity, 0 AS hours_ahead,
           least(capacity, greatest(0, num_bikes_available))::DOUBLE AS stock
    FROM station_status_current WHERE fill_ratio IS NOT NULL
    UNION ALL
    SELECT stocks.station_id, capacity, hours_ahead + 1,
           least(capacity, greatest(0, stock + coalesce(expected_net_flow, 0)))
    FROM stocks
    JOIN steps ON step = hours_ahead
    LEFT JOIN demand_baseline ON demand_baseline.station_id = stocks.station_id
     AND day_of_week = dayofweek(wall_time) AND local_hour = hour(wall_time)
)
SELECT station_id, hours_ahead, round(stock, 6) AS projected_bikes,
       CASE WHEN projected_bikes = 0 THEN 'empty' WHEN projected_bikes = capacity THEN 'full'
            ELSE 'ok' END AS outlook
FROM stocks WHERE hours_ahead > 0
