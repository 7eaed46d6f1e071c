SELECT source_key,
       CASE WHEN content IS NULL THEN 'no_archive'
            WHEN status IS NULL THEN 'no_entry'
            WHEN trip_archives.etag <> ingestion_manifest.etag THEN 'etag_differs'
            WHEN octet_length(content) <> size_bytes THEN 'size_differs' ELSE 'ok' END AS finding,
       octet_length(content) AS stored_bytes, size_bytes AS recorded_bytes,
       status AS manifest_status
FROM trip_archives FULL JOIN ingestion_manifest USING (source_key)
