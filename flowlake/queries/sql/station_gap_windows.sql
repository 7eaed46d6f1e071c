-- needs: stream_station_gaps collector_outages
WITH gaps AS (
    SELECT station_id,
           lag(observed_at_utc) OVER (PARTITION BY station_id ORDER BY observed_at_utc)
               AS gap_start,
           observed_at_utc AS gap_end, gap_minutes
    FROM stream_station_gaps QUALIFY gap_minutes > 60
)
SELECT *, EXISTS (
           FROM collector_outages WHERE outage_start < gap_end AND outage_end > gap_start
       ) AS during_outage
FROM gaps
