WITH listed AS (
    SELECT * FROM station_loads
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, _ingested_at
        ORDER BY short_name DESC, name DESC, lat DESC, lon DESC, capacity DESC, _batch_id DESC
    ) = 1
), changes AS (
    SELECT * FROM listed
    QUALIFY (short_name, name, lat, lon, capacity) IS DISTINCT FROM
        lag((short_name, name, lat, lon, capacity))
            OVER (PARTITION BY station_id ORDER BY _ingested_at)
)
SELECT station_id, short_name, name, lat, lon, capacity, _batch_id, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY station_id ORDER BY _ingested_at) AS valid_to
FROM changes
