WITH listed AS (
    SELECT request_id, caller_role, nullif(community_id, '') AS asked_id, nullif(region, '') AS asked_region,
           coalesce(CASE caller_role
               WHEN 'corporate_admin' THEN (SELECT list(c.community_id) FROM communities c)
               WHEN 'regional_director'
               THEN (SELECT list(c.community_id) FROM communities c WHERE c.region = r.caller_region)
               ELSE [caller_community_id] END, []) AS granted,
           coalesce((SELECT list(c.community_id) FROM communities c WHERE c.region = r.region), []) AS in_region
    FROM report_requests r
), decided AS (
    SELECT request_id,
           CASE WHEN asked_id IS NOT NULL THEN [asked_id]
                WHEN asked_region IS NOT NULL THEN list_intersect(granted, in_region)
                ELSE granted END AS scope,
           CASE WHEN caller_role = 'corporate_admin' THEN 'allowed'
                WHEN coalesce(caller_role, '') NOT IN ('regional_director', 'community_executive_director')
                THEN 'denied_role'
                WHEN asked_id IS NOT NULL THEN if(list_contains(granted, asked_id), 'allowed', 'denied_community')
                WHEN asked_region IS NOT NULL AND len(scope) = 0 THEN 'denied_region'
                ELSE 'allowed' END AS decision
    FROM listed
), visible AS (
    SELECT * FROM (SELECT request_id, unnest(scope) AS community_id FROM decided WHERE decision = 'allowed')
    SEMI JOIN communities USING (community_id)
)
SELECT request_id, decision, community_id FROM decided LEFT JOIN visible USING (request_id)
