-- uses: check_row_counts, check_totals, check_foreign_keys, check_key_uniqueness, check_lease_overlaps
-- uses: check_occupancy_range, check_stay_dates, check_future_dates, check_value_ranges
WITH violations (check_name, found) AS (
    SELECT 'no_overlapping_leases_per_resident', count(*) FROM check_lease_overlaps
    UNION ALL SELECT 'no_negative_or_over_100_occupancy', count(*) FROM check_occupancy_range
    UNION ALL SELECT 'no_discharge_before_admit', count(*) FROM check_stay_dates
    UNION ALL SELECT 'no_future_dated_events', count(*) FROM check_future_dates
    UNION ALL
    SELECT name, (SELECT count(*) FROM check_value_ranges WHERE check_name = name)
    FROM unnest(['acuity_scores_within_range', 'incident_severity_within_1_5', 'review_rating_within_1_5']) AS n (name)
), outcomes AS (
    SELECT check_name, if(found = 0, 'pass', 'fail') AS status FROM violations
    UNION ALL SELECT check_name, status FROM check_row_counts
    UNION ALL SELECT check_name, status FROM check_totals
    UNION ALL SELECT check_name, status FROM check_foreign_keys
    UNION ALL SELECT check_name, status FROM check_key_uniqueness
)
SELECT check_name, status,
       CASE WHEN status = 'pass' THEN 'n/a'
            WHEN check_name LIKE '%within_1_5' THEN 'medium' ELSE 'high' END AS severity,
       CASE WHEN status = 'pass' THEN 'n/a'
            WHEN check_name IN ('no_overlapping_leases_per_resident', 'no_future_dated_events') THEN 'raise_to_client'
            ELSE 'fix_in_pipeline' END AS action
FROM outcomes
