SELECT ingest_date, DATE '2025-06-15' - ingest_date > 180 AS expired, rows_before,
       CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
FROM (SELECT _ingested_at::DATE AS ingest_date, count(*) AS rows_before FROM bronze_trips
    GROUP BY 1)
