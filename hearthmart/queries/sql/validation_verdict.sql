-- uses: validation_suite, anomaly_log
SELECT count(*) AS checks_run, count(*) FILTER (WHERE status = 'pass') AS checks_passed,
       count(*) FILTER (WHERE status = 'fail') AS checks_failed, checks_failed = 0 AS safe_to_approve,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (WHERE status = 'fail'), '') AS failing_checks,
       (SELECT count(*) FROM anomaly_log) AS anomaly_count,
       (SELECT coalesce(sum(a.rows_affected), 0)::BIGINT FROM anomaly_log a) AS rows_affected
FROM validation_suite
