-- The demand baseline from all events, and from those before the week that is forecast.
-- needs: trip_ends
WITH known AS (
    SELECT * FROM (SELECT *, unnest([true, false]) AS training_only FROM trip_ends)
    WHERE station_id IS NOT NULL AND at_local IS NOT NULL
      AND (NOT training_only OR at_local < TIMESTAMP '2025-03-22')
), calendar AS (
    SELECT training_only, dayofweek(day)::INT AS day_of_week, count(*) AS days
    FROM (
        SELECT training_only,
               unnest(generate_series(min(at_local::DATE), max(at_local::DATE), INTERVAL 1 DAY))
                   AS day
        FROM known GROUP BY training_only
    )
    GROUP BY ALL
)
SELECT known.training_only, station_id, day_of_week, hour(at_local)::INT AS local_hour,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals, days,
       sum(change) / max(days) AS expected_net_flow
FROM known JOIN calendar
  ON calendar.training_only = known.training_only AND day_of_week = dayofweek(at_local)
GROUP BY ALL
