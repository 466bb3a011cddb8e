-- uses: silver_shifts, dim_community
SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id, role AS latest_role,
       community_key AS latest_community_key
FROM (SELECT * FROM silver_shifts JOIN dim_community USING (community_id)
      WHERE employee_id IS NOT NULL
      QUALIFY 1 = row_number() OVER (PARTITION BY employee_id ORDER BY shift_date DESC NULLS LAST, shift_id DESC))
