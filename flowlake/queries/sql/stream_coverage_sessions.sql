-- needs: stream_station_gaps
SELECT station_id, min(observed_at_utc) AS session_start, max(observed_at_utc) AS session_end,
       count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (gap_minutes > 60) OVER (
               PARTITION BY station_id ORDER BY observed_at_utc
           ) AS breaks
    FROM stream_station_gaps
)
GROUP BY station_id, breaks
