-- needs: silver_checks fct_trip fct_station_status dim_date small_dimensions
WITH models AS (
    SELECT 'stg_trips' AS model, 'silver' AS layer, count(*) AS size FROM stg_trips
    UNION ALL SELECT 'stg_station_status', 'silver', count(*) FROM stg_station_status
    UNION ALL SELECT 'station_snapshot_scd2', 'silver', count(*) FROM station_snapshot_scd2
    UNION ALL SELECT 'dim_station', 'gold', count(*) FROM dim_station
    UNION ALL SELECT 'dim_date', 'gold', count(*) FROM dim_date
    UNION ALL SELECT name, 'gold', (SELECT count(*) FROM small_dimensions WHERE dimension = name)
              FROM (VALUES ('dim_time'), ('dim_member_type'), ('dim_rideable_type')) AS small(name)
    UNION ALL SELECT 'fct_trip', 'gold', count(*) FROM fct_trip
    UNION ALL SELECT 'fct_station_status', 'gold', count(*) FROM fct_station_status
    UNION ALL SELECT 'mart_platform_health', 'gold', 1
)
SELECT gate, model, layer,
       CASE WHEN gate = 'error' AND layer = 'gold' AND 'fail' IN (SELECT status FROM silver_checks)
            THEN 'skipped' ELSE 'built' END AS status,
       CASE WHEN gate = 'warn' OR layer = 'silver'
           OR 'fail' NOT IN (SELECT status FROM silver_checks)
            THEN size END AS row_count
FROM (SELECT *, unnest(['error', 'warn']) AS gate FROM models)
