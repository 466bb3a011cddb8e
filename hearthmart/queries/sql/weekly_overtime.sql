-- uses: silver_shifts
SELECT employee_id, week_start, sum(hours)::DOUBLE AS total_hours, (sum(hours) - 40)::DOUBLE AS overtime_hours,
       sum((greatest(so_far, 40) - greatest(so_far - hours, 40)) * hourly_rate) AS overtime_cost,
       count(DISTINCT community_id) AS community_count
FROM (SELECT *, date_trunc('week', shift_date)::DATE AS week_start, hours_worked::VARCHAR::DECIMAL(30, 18) AS hours,
             sum(hours) OVER (PARTITION BY employee_id, week_start ORDER BY shift_date, shift_id) AS so_far
      FROM silver_shifts
      WHERE shift_date IS NOT NULL AND hours_worked > 0 AND employee_id <> 'E0000000000')
GROUP BY ALL
HAVING sum(hours) > 40
