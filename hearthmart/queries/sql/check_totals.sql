-- uses: fact_lease, fact_labor, fact_resident_day
SELECT 'aggregate_reconciliation[' || total || ']' AS check_name, expected::DOUBLE AS expected,
       actual::DOUBLE AS actual, if(sides.expected = sides.actual, 'pass', 'fail') AS status
FROM (VALUES
    ('total_lease_revenue', (SELECT coalesce(sum(monthly_rate), 0)::DECIMAL(30, 6) FROM silver_leases),
     (SELECT coalesce(sum(monthly_rate), 0)::DECIMAL(30, 6) FROM fact_lease)),
    ('total_shift_hours', (SELECT coalesce(sum(hours_worked::DECIMAL(30, 6)), 0) FROM silver_shifts),
     (SELECT coalesce(sum(hours_worked::DECIMAL(30, 6)), 0) FROM fact_labor)),
    ('total_resident_days',
     (SELECT coalesce(sum(days) FILTER (WHERE days > 0), 0)::BIGINT
      FROM (SELECT coalesce(discharge_date, (SELECT as_of FROM reporting_period)) - admit_date + 1 AS days
            FROM dim_resident)),
     (SELECT count(*) FROM fact_resident_day))
) AS sides (total, expected, actual)
