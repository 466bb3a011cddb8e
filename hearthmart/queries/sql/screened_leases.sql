SELECT lease_id, resident_id, unit_id, community_id, read_date(raw.move_in_date) AS move_in_date,
       read_date(raw.move_out_date) AS move_out_date, move_out_reason,
       read_whole(raw.monthly_rate) AS monthly_rate, source_file,
       if(community_id IN (SELECT community_id FROM communities), NULL, 'unknown_community_id') AS reject_reason
FROM leases raw
QUALIFY 1 = row_number() OVER (PARTITION BY lease_id ORDER BY newest_first(leases))
