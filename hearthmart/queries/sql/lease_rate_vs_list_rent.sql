-- uses: silver_leases, silver_units
SELECT lease_id, l.community_id, monthly_rate, snapshot_date, monthly_rent AS list_rent,
       100 * (monthly_rent - monthly_rate) / nullif(monthly_rent, 0) AS discount_pct
FROM silver_leases l
LEFT JOIN (SELECT * FROM silver_units WHERE monthly_rent IS NOT NULL) u
  ON u.unit_id = l.unit_id AND snapshot_date <= move_in_date
QUALIFY 1 = row_number() OVER (PARTITION BY lease_id ORDER BY snapshot_date DESC)
