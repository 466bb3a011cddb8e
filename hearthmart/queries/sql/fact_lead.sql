-- uses: silver_leads, dim_community
SELECT lead_id, community_key, lead_source, created_date, tour_date, deposit_date, move_in_date, status, lost_reason
FROM silver_leads JOIN dim_community USING (community_id)
