-- needs: rebalancing_recommendation station_flow_hourly
WITH pairs AS (
    SELECT action AS recommended, abs(unexplained_delta) AS bikes,
           CASE WHEN unexplained_delta >= 5 THEN 'REDISTRIBUTE_BIKES'
                WHEN unexplained_delta <= -5 THEN 'REMOVE_BIKES' ELSE 'NONE' END AS observed
    FROM rebalancing_recommendation JOIN station_flow_hourly USING (station_id)
    WHERE hour_utc = run_at AND unexplained_delta IS NOT NULL AND NOT has_gap
), cells AS (
    SELECT recommended, unnest(['REDISTRIBUTE_BIKES', 'REMOVE_BIKES', 'NONE']) AS observed
    FROM (VALUES ('REDISTRIBUTE_BIKES'), ('REMOVE_BIKES'), ('NONE')) AS actions(recommended)
)
SELECT recommended, observed, count(bikes) AS station_hours,
       coalesce(sum(bikes), 0)::BIGINT AS bikes_moved,
       count(bikes) / nullif(sum(count(bikes)) OVER (PARTITION BY recommended), 0) AS share
FROM cells LEFT JOIN pairs USING (recommended, observed) GROUP BY recommended, observed
