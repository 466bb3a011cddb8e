-- uses: silver_leases, current_residents
SELECT later.lease_id, resident_id, later.move_in_date,
       max(coalesce(earlier.move_out_date, DATE '2200-01-01')) AS prior_end
FROM silver_leases later
JOIN silver_leases earlier USING (resident_id)
SEMI JOIN current_residents USING (resident_id)
WHERE earlier.move_in_date < later.move_in_date
   OR (earlier.move_in_date = later.move_in_date AND earlier.lease_id < later.lease_id)
GROUP BY ALL
HAVING later.move_in_date < prior_end
