SELECT row_number() OVER (ORDER BY community_id) AS community_key, community_id, state, region
FROM communities
