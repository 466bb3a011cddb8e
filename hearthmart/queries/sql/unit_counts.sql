-- uses: dim_unit
SELECT community_id, count(*) AS total_units FROM dim_unit JOIN dim_community USING (community_key) GROUP BY ALL
