-- needs: source_freshness
WITH paused_minutes AS (
    SELECT minute
    FROM range(TIMESTAMP '2025-03-20', TIMESTAMP '2025-03-30', INTERVAL 1 MINUTE) AS all_of(minute)
    WHERE minute::TIME >= TIME '03:30' AND minute::TIME < TIME '04:00'
       OR minute >= TIMESTAMP '2025-03-23 03:45' AND minute < TIMESTAMP '2025-03-23 11:00'
), aged AS (
    SELECT checked_at, checked_at IN (FROM paused_minutes) AS planned,
           epoch_us(checked_at) - epoch_us(last_loaded_at) - (
               SELECT sum(greatest(0, least(epoch_us(minute) + 60000000, epoch_us(checked_at))
                                      - greatest(epoch_us(minute), epoch_us(last_loaded_at))))
               FROM paused_minutes
           ) AS age
    FROM source_freshness
), judged AS (
    SELECT *, CASE WHEN planned THEN 'planned' WHEN age <= 15 * 60e6 THEN 'pass'
                   WHEN age <= 60 * 60e6 THEN 'warn' ELSE 'error' END AS verdict,
           lag(verdict) OVER (PARTITION BY planned ORDER BY checked_at) AS previous
    FROM aged
)
SELECT checked_at::DATE AS day_utc,
       count(*) FILTER (planned) AS planned_checks,
       count(*) FILTER (verdict = 'pass') AS passed_checks,
       count(*) FILTER (verdict = 'warn') AS warned_checks,
       count(*) FILTER (verdict = 'error') AS error_checks,
       count(*) FILTER (verdict = 'error' AND previous IS DISTINCT FROM 'error') AS alerts,
       passed_checks / nullif(count(*) - planned_checks, 0) AS availability
FROM judged GROUP BY day_utc
