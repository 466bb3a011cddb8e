-- uses: silver_leases
SELECT * EXCLUDE (source_file)
FROM silver_leases JOIN (SELECT lease_id, count(*) AS rows_seen FROM leases GROUP BY ALL) USING (lease_id)
