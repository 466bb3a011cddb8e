-- uses: quarantine_rejects
SELECT feed, reject_reason AS reason, source_file, count(*) AS rows_affected,
       if(reject_reason = 'unresolvable_hourly_rate', 'high', 'medium') AS severity, 'quarantine' AS action
FROM quarantine_rejects
GROUP BY feed, reject_reason, source_file
