-- needs: trip_ends
SELECT code, date_trunc('month', day)::DATE AS month_start,
       sum(went)::BIGINT AS departures, sum(went + net)::BIGINT AS arrivals,
       sum(net)::BIGINT AS net_flow, count(*) FILTER (net > 0) AS days_gaining,
       count(*) FILTER (net < 0) AS days_losing, sum(abs(net))::BIGINT AS bikes_to_move
FROM (
    SELECT code, at_local::DATE AS day, count(*) FILTER (change < 0) AS went, sum(change) AS net
    FROM trip_ends WHERE at_local IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
