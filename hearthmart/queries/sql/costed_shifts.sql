-- uses: silver_shifts
SELECT *, date_trunc('month', shift_date)::DATE AS month,
       hours_worked::DECIMAL(19, 6) * hourly_rate::DECIMAL(15, 6) AS cost
FROM silver_shifts
WHERE shift_date IS NOT NULL
