SELECT lead_id, community_id, lead_source, read_date(raw.created_date) AS created_date,
       read_date(raw.tour_date) AS tour_date, read_date(raw.deposit_date) AS deposit_date,
       read_date(raw.move_in_date) AS move_in_date, status, lost_reason, source_file,
       CASE WHEN count(*) OVER (PARTITION BY lead_id) > 1 THEN 'duplicate_lead_id_conflicting_data'
            WHEN NOT coalesce(community_id IN (SELECT community_id FROM communities), false)
            THEN 'unknown_community_id' END AS reject_reason
FROM leads raw
