-- uses: scoped_requests, costed_shifts, resident_days
WITH daily AS (
    SELECT community_id, month, date, count(*) AS present FROM resident_days GROUP BY ALL
    UNION ALL BY NAME
    SELECT community_id, month, shift_date AS date, count(*) AS worked, sum(cost) AS cost
    FROM costed_shifts GROUP BY ALL
)
SELECT request_id, community_id, month, sum(cost)::DOUBLE AS total_labor_cost, sum(present)::BIGINT AS resident_days,
       round((100 * sum(cost))::DOUBLE / sum(present)) / 100 AS labor_cost_per_resident_day
FROM scoped_requests JOIN daily USING (community_id)
WHERE report = 'labor_cost' AND date BETWEEN first_day AND final_day
GROUP BY ALL
HAVING sum(present) > 0 AND sum(worked) > 0
