SELECT unit_id, community_id, unit_type, read_whole(raw.monthly_rent) AS monthly_rent,
       read_date(raw.snapshot_date) AS snapshot_date, source_file,
       if(community_id IN (SELECT community_id FROM communities), NULL, 'unknown_community_id') AS reject_reason,
       row_number() OVER (ORDER BY newest_first(unit_snapshots)) AS age_rank
FROM unit_snapshots raw
QUALIFY 1 = row_number() OVER (PARTITION BY unit_id, read_date(raw.snapshot_date)
                               ORDER BY newest_first(unit_snapshots))
