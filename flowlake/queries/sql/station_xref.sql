-- needs: trip_ends dim_station
WITH sightings AS (
    SELECT code, name, at_lat, at_lng FROM trip_ends
    WHERE station_id IS NULL
      AND at_local IS NOT NULL AND name IS NOT NULL AND at_lat IS NOT NULL AND at_lng IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY at_local DESC, name DESC, at_lat DESC, at_lng DESC
    ) = 1
), nearest AS (
    SELECT code, station_id AS namesake,
           12742 * asin(sqrt(
               sin(radians(lat - at_lat) / 2) ** 2
               + cos(radians(at_lat)) * cos(radians(lat)) * sin(radians(lng - at_lng) / 2) ** 2
           )) AS distance_km
    FROM sightings JOIN dim_station
      ON nullif(regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g'), '')
         = regexp_replace(lower(station_name), '[^\pL\p{Nd}]', '', 'g')
    WHERE is_current AND distance_km <= 0.2
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY distance_km, station_id) = 1
)
SELECT code,
       CASE WHEN station_id IS NOT NULL THEN 'code'
            WHEN namesake IS NOT NULL THEN 'name_distance' ELSE 'none' END AS method,
       coalesce(station_id, namesake) AS station_id, distance_km
FROM (SELECT DISTINCT code, station_id FROM trip_ends) LEFT JOIN nearest USING (code)
