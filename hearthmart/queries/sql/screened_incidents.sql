SELECT incident_id, resident_id, community_id, read_date(raw.incident_date) AS incident_date, incident_type,
       read_whole(raw.severity) AS severity, reported_by, source_file,
       if(community_id IN (SELECT community_id FROM communities), NULL, 'unknown_community_id') AS reject_reason
FROM incidents raw
QUALIFY 1 = row_number() OVER (PARTITION BY incident_id ORDER BY newest_first(incidents))
