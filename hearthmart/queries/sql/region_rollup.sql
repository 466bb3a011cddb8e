-- uses: view_monthly_occupancy, view_labor_cost
WITH figures AS (
    SELECT region, state, month, occupied_resident_days AS occupied, total_units * day(last_day(month)) AS available,
           coalesce(total_labor_cost, 0) AS cost
    FROM view_monthly_occupancy LEFT JOIN view_labor_cost USING (community_id, month)
)
SELECT level, region, state, month, count(*) AS communities, sum(occupied)::BIGINT AS resident_days,
       sum(available)::BIGINT AS unit_days, sum(cost) AS labor_cost,
       100 * sum(occupied) / sum(available) AS occupancy_pct, sum(cost) / sum(occupied) AS labor_cost_per_resident_day
FROM (SELECT 'state' AS level, * FROM figures
      UNION ALL BY NAME SELECT 'region' AS level, * EXCLUDE (state) FROM figures
      UNION ALL BY NAME SELECT 'company' AS level, * EXCLUDE (region, state) FROM figures)
GROUP BY ALL
