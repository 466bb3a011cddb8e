-- uses: view_monthly_occupancy
SELECT *, (2000 * occupied_resident_days + total_units * days_in_month) // (2 * total_units * days_in_month) / 10
           AS occupancy_rate_pct
FROM (SELECT community_id, month, occupied_resident_days, total_units, day(last_day(month)) AS days_in_month
      FROM view_monthly_occupancy)
WHERE occupancy_rate_pct NOT BETWEEN 0 AND 100
