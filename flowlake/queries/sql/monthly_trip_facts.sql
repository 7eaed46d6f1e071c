-- The whole trip fact as it stood at the end of each month of ingestion.
-- needs: measured_copies dim_station
WITH runs AS (
    SELECT DISTINCT date_trunc('month', _ingested_at)::DATE AS run_month,
           run_month + INTERVAL 1 MONTH AS run_at
    FROM bronze_trips
), codes AS (
    SELECT run_at AS as_of, short_name, station_key
    FROM runs JOIN dim_station ON valid_from < run_at AND coalesce(valid_to >= run_at, true)
    WHERE short_name <> ''
    QUALIFY row_number() OVER (
        PARTITION BY run_at, short_name ORDER BY valid_from DESC, station_id DESC
    ) = 1
), trips AS (
    SELECT * FROM runs JOIN measured_copies ON _ingested_at < run_at
    QUALIFY copy = min(copy) OVER (PARTITION BY run_at, ride_id)
)
SELECT ride_id, trip_date, started_at_utc, ended_at_utc,
       origin.station_key AS start_station_key, destination.station_key AS end_station_key,
       start_date_key, end_date_key, start_time_key, end_time_key, member_type, rideable_type,
       trip_duration_sec, distance_km, run_month, _ingested_at >= run_month AS is_delivered
FROM trips
LEFT JOIN codes AS origin ON origin.as_of = run_at AND origin.short_name = start_station_id
LEFT JOIN codes AS destination ON destination.as_of = run_at
AND destination.short_name = end_station_id
