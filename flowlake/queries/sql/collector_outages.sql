SELECT lag(_ingested_at) OVER (ORDER BY _ingested_at) AS outage_start, _ingested_at AS outage_end
FROM bronze_station_status
QUALIFY outage_end > outage_start + INTERVAL 15 MINUTE
