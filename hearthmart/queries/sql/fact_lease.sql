-- uses: silver_leases, current_residents, dim_unit
SELECT lease_id, resident_key, unit_key, c.community_key, move_in_date, move_out_date, move_out_reason, monthly_rate
FROM silver_leases
JOIN dim_community c USING (community_id)
LEFT JOIN current_residents USING (resident_id)
LEFT JOIN dim_unit USING (unit_id)
