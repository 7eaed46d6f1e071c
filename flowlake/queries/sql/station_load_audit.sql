-- needs: trip_ends
WITH loads AS (
    SELECT _ingested_at AS loaded_at, count(*) AS row_count,
           list_distinct(list(station_id)) AS ids, list(short_name) AS short_names
    FROM station_loads GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(ids) OVER (ORDER BY loaded_at), []) AS ids_before,
           (SELECT list(DISTINCT code) FROM trip_ends) AS codes
    FROM loads
)
SELECT loaded_at, row_count, len(ids) AS stations,
       len(ids) - len(list_intersect(ids, ids_before)) AS added,
       len(ids_before) - len(list_intersect(ids, ids_before)) AS removed,
       len(list_intersect(codes, short_names)) / len(codes) AS match_rate
FROM compared
