-- uses: scoped_requests, resident_days, unit_counts, dim_date
WITH census AS (
    SELECT community_id, month, date, count(*) AS present
    FROM resident_days SEMI JOIN dim_date USING (date)
    GROUP BY ALL
)
SELECT request_id, community_id, month, sum(present)::BIGINT AS occupied_resident_days, total_units,
       day(last_day(month)) AS days_in_month,
       (2000 * occupied_resident_days + total_units * days_in_month) // (2 * total_units * days_in_month) / 10
           AS occupancy_rate_pct
FROM scoped_requests JOIN census USING (community_id) JOIN unit_counts USING (community_id)
WHERE report = 'occupancy' AND date BETWEEN first_day AND final_day
GROUP BY request_id, community_id, month, total_units
