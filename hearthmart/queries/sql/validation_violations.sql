-- uses: validation_suite, reporting_period, dim_resident, dim_resident_care_level
-- uses: fact_lease, fact_labor, fact_incident, fact_review, fact_lead
SELECT check_name, table_name, record_id, violation_date, severity, action
FROM (SELECT DISTINCT 'no_overlapping_leases_per_resident' AS check_name, 'dim_resident' AS table_name,
             resident_id AS record_id, NULL::DATE AS violation_date
      FROM check_lease_overlaps
      UNION ALL SELECT 'no_negative_or_over_100_occupancy', 'dim_community', community_id, month FROM check_occupancy_range
      UNION ALL SELECT 'no_discharge_before_admit', 'dim_resident', resident_id, NULL FROM check_stay_dates
      UNION ALL SELECT check_name, if(check_name LIKE 'acuity%', 'dim_resident', 'fact_' || split_part(check_name, '_', 1)),
                       record_id, NULL
                FROM check_value_ranges
      UNION ALL SELECT 'no_future_dated_events', *
                FROM (SELECT 'fact_incident', incident_id, incident_date AS day FROM fact_incident
                      UNION ALL SELECT 'fact_review', review_id, review_date FROM fact_review
                      UNION ALL SELECT 'fact_lease', lease_id, move_in_date FROM fact_lease
                      UNION ALL SELECT 'fact_labor', shift_id, shift_date FROM fact_labor
                      UNION ALL SELECT 'fact_lead', lead_id, created_date FROM fact_lead
                      UNION ALL SELECT 'dim_resident', resident_id, discharge_date FROM dim_resident)
                WHERE day > (SELECT as_of FROM reporting_period)
      UNION ALL SELECT 'natural_key_uniqueness[dim_resident_care_level.resident_id+effective_date]',
                       'dim_resident_care_level', resident_id, effective_date
                FROM dim_resident_care_level GROUP BY ALL HAVING count(*) > 1)
JOIN validation_suite USING (check_name)
