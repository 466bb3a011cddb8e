-- uses: silver_leases, dim_date
SELECT lease_id, unit_id, community_id, monthly_rate, date, date_trunc('month', date)::DATE AS month
FROM silver_leases JOIN dim_date ON date >= move_in_date AND date < coalesce(move_out_date, DATE '9999-12-31')
