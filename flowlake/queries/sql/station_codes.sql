-- needs: dim_station
SELECT short_name AS code, station_id, station_key FROM dim_station
WHERE is_current AND short_name <> ''
QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY valid_from DESC, station_id DESC) = 1
