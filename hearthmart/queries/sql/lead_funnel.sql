-- uses: silver_leads
SELECT community_id, lead_source, count(*) AS lead_count, count(tour_date) AS toured, count(deposit_date) AS deposited,
       count(*) FILTER (WHERE status = 'Won') AS won, count(*) FILTER (WHERE status = 'Lost') AS lost,
       100 * won / nullif(won + lost, 0) AS win_rate_pct,
       median((move_in_date - created_date)::DOUBLE) FILTER (WHERE status = 'Won') AS median_days_to_move_in,
       first(lost_reason ORDER BY alike DESC, lost_reason) FILTER (WHERE status = 'Lost' AND lost_reason IS NOT NULL)
           AS top_lost_reason
FROM (SELECT *, count(*) OVER (PARTITION BY community_id, lead_source, status, lost_reason) AS alike FROM silver_leads)
GROUP BY community_id, lead_source
