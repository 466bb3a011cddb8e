-- uses: silver_leases, silver_incidents, silver_care_changes, current_residents, dim_unit, dim_employee
SELECT reference, missing_id, count(*) AS row_count
FROM (SELECT 'silver_leases.resident_id' AS reference, resident_id AS missing_id
      FROM silver_leases ANTI JOIN current_residents USING (resident_id)
      UNION ALL SELECT 'silver_incidents.resident_id', resident_id
      FROM silver_incidents ANTI JOIN current_residents USING (resident_id)
      UNION ALL SELECT 'silver_care_changes.resident_id', resident_id
      FROM silver_care_changes ANTI JOIN current_residents USING (resident_id)
      UNION ALL SELECT 'silver_leases.unit_id', unit_id FROM silver_leases ANTI JOIN dim_unit USING (unit_id)
      UNION ALL SELECT 'silver_incidents.reported_by', reported_by
      FROM silver_incidents ANTI JOIN dim_employee ON reported_by = employee_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
