-- needs: trip_copies
WITH files AS (
    SELECT _source_file, count(DISTINCT _ingested_at) AS loads, count(*) AS bronze_rows,
           count(*) FILTER (_ingested_at = last_load) AS last_load_rows,
           count(*) FILTER (copy = 1) AS silver_rows, count(*) FILTER (copy > 1) AS duplicate_rows
    FROM (SELECT *, max(_ingested_at) OVER (PARTITION BY _source_file) AS last_load
        FROM trip_copies)
    GROUP BY ALL
)
SELECT files.*, row_count AS manifest_rows, row_count = last_load_rows AS manifest_agrees
FROM files LEFT JOIN ingestion_manifest ON source_key = _source_file
