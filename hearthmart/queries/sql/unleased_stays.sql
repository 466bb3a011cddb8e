-- uses: resident_days, silver_leases, dim_date
SELECT resident_id, community_id, min(date) AS unleased_from, max(date) AS unleased_through, count(*) AS nights
FROM (SELECT *, date - (row_number() OVER (PARTITION BY resident_id ORDER BY date))::INT AS run
      FROM resident_days d SEMI JOIN dim_date USING (date)
      WHERE date IS DISTINCT FROM discharge_date
        AND NOT EXISTS (FROM silver_leases l
                        WHERE l.resident_id = d.resident_id
                          AND date >= move_in_date AND date < coalesce(move_out_date, DATE '9999-12-31')))
GROUP BY resident_id, community_id, run
