-- needs: latest_readings
SELECT _batch_id, count(*) AS readings, min(lag_minutes) AS min_lag_minutes,
       avg(lag_minutes) AS mean_lag_minutes, quantile_cont(lag_minutes, 0.95) AS p95_lag_minutes,
       max(lag_minutes) AS max_lag_minutes, round(p95_lag_minutes, 6) < 5 AS slo_met
FROM latest_readings GROUP BY _batch_id
