WITH results AS (
    SELECT test_name, invocation_id, max(recorded_at) AS ran_at,
           bool_or(status IN ('fail', 'error')) AS failed
    FROM test_results WHERE status IN ('pass', 'warn', 'fail', 'error') GROUP BY ALL
), numbered AS (
    -- A streak of failures shares its number with the result that resolves it.
    SELECT *, count(*) FILTER (NOT failed) OVER (
               PARTITION BY test_name ORDER BY ran_at DESC, invocation_id DESC
           ) AS streak
    FROM results
)
SELECT test_name, first(invocation_id ORDER BY ran_at, invocation_id) AS first_invocation_id,
       min(ran_at) AS started_at, max(ran_at) FILTER (failed) AS last_failed_at,
       count(*) FILTER (failed) AS failed_runs, max(ran_at) FILTER (NOT failed) AS resolved_at
FROM numbered GROUP BY test_name, streak HAVING failed_runs > 0
