-- needs: timed_readings
SELECT time_bucket(INTERVAL 15 MINUTE, _ingested_at) - to_minutes(earlier) AS window_start,
       count(*) AS deliveries, count(*) FILTER (lag_minutes < 5) AS on_time,
       max(lag_minutes) AS max_lag_minutes, on_time * 100 >= deliveries * 95 AS slo_met
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM timed_readings)
WHERE observed_at_utc IS NOT NULL GROUP BY 1
