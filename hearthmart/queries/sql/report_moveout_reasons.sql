-- uses: scoped_requests, silver_leases
SELECT request_id, community_id, move_out_reason, count(*) AS reason_count,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY request_id, community_id)) / 10 AS pct_of_moveouts
FROM (SELECT *, coalesce(period_date, (SELECT max(move_out_date) FROM silver_leases)) AS up_to
      FROM scoped_requests WHERE report = 'moveout_reasons')
JOIN silver_leases USING (community_id)
WHERE move_out_date BETWEEN up_to - INTERVAL 12 MONTH AND up_to
GROUP BY request_id, community_id, move_out_reason
