-- uses: dim_employee
SELECT shift_id, community_key, employee_key, role, shift_date, hours_worked, hourly_rate,
       hours_worked * hourly_rate AS labor_cost
FROM silver_shifts JOIN dim_community USING (community_id) LEFT JOIN dim_employee USING (employee_id)
