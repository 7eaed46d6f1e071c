-- needs: fct_trip fct_station_status
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY fact, day_utc ORDER BY station NULLS FIRST) AS place
    FROM (
        SELECT 'fct_trip' AS fact, trip_date AS day_utc, start_station_key AS station FROM fct_trip
        UNION ALL
        SELECT 'fct_station_status', observed_at_utc::DATE, station_id FROM fct_station_status
    )
)
SELECT fact, day_utc, station, count(*) AS row_count, min(place) AS first_place,
       max(place) AS last_place
FROM placed GROUP BY ALL
