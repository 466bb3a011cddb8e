-- uses: lease_days
SELECT community_id, month, count(DISTINCT lease_id) AS active_leases, count(*) AS lease_days,
       coalesce(sum(monthly_rate), 0) / day(last_day(month)) AS revenue,
       count(DISTINCT lease_id) FILTER (WHERE monthly_rate IS NULL) AS unpriced_leases
FROM lease_days
GROUP BY community_id, month
