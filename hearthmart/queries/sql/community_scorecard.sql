-- uses: resident_days, unit_counts, monthly_lease_revenue, costed_shifts
-- uses: silver_incidents, silver_leads, silver_reviews
SELECT community_id, month, days AS resident_days, coalesce(u.total_units, 0) AS total_units,
       100 * days / (u.total_units * day(last_day(month))) AS occupancy_pct, coalesce(revenue, 0) AS revenue,
       (SELECT coalesce(sum(cost), 0)::DOUBLE FROM costed_shifts x
        WHERE x.community_id = m.community_id AND x.month = m.month) AS labor_cost,
       (SELECT count(*) FROM silver_incidents x
        WHERE x.community_id = m.community_id AND date_trunc('month', incident_date) = m.month) AS incidents,
       (SELECT count(*) FROM silver_leases x
        WHERE x.community_id = m.community_id AND date_trunc('month', move_out_date) = m.month) AS move_outs,
       (SELECT count(*) FROM silver_leads x
        WHERE x.community_id = m.community_id AND date_trunc('month', created_date) = m.month) AS new_leads,
       (SELECT avg(rating) FROM silver_reviews x
        WHERE x.community_id = m.community_id AND date_trunc('month', review_date) = m.month) AS avg_rating
FROM (SELECT community_id, month, count(*) AS days FROM resident_days SEMI JOIN dim_date USING (date) GROUP BY ALL) m
LEFT JOIN unit_counts u USING (community_id)
LEFT JOIN monthly_lease_revenue USING (community_id, month)
