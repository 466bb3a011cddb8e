-- uses: dim_unit, lease_days
SELECT unit_id, community_id, date, date_trunc('month', date)::DATE AS month, coalesce(is_leased, false) AS is_leased
FROM (SELECT unit_id, community_id, unnest((SELECT list(date) FROM dim_date)) AS date
      FROM dim_unit JOIN dim_community USING (community_key))
LEFT JOIN (SELECT DISTINCT unit_id, date, true AS is_leased FROM lease_days) USING (unit_id, date)
