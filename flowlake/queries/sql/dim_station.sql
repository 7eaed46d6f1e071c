-- needs: station_snapshot_scd2
SELECT md5(concat_ws('|', station_id, valid_from)) AS station_key, station_id, short_name,
       name AS station_name, lat, lon AS lng, capacity, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM station_snapshot_scd2
