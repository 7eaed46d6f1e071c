SELECT invocation_id, max(recorded_at) AS recorded_at, count(*) AS tests_total,
       count_if(status = 'pass')::BIGINT AS tests_passed,
       count_if(status = 'warn')::BIGINT AS tests_warned,
       count_if(status IN ('error', 'fail'))::BIGINT AS tests_failed,
       ((tests_failed * 20000 + tests_total) // (2 * tests_total)) / 10000 AS test_error_rate,
       sum(failures)::BIGINT AS failing_rows, sum(execution_time) AS execution_seconds
FROM test_results GROUP BY invocation_id
