SELECT *, CASE WHEN NOT coalesce(community_id IN (SELECT community_id FROM communities), false)
               THEN 'unknown_community_id'
               WHEN hourly_rate IS NULL THEN 'unresolvable_hourly_rate' END AS reject_reason
FROM (SELECT shift_id, community_id, employee_id, role, read_date(raw.shift_date) AS shift_date,
             read_number(raw.hours_worked) AS hours_worked, read_rate(raw.hourly_rate) AS hourly_rate,
             source_file, ingested_at,
             row_number() OVER (PARTITION BY shift_id ORDER BY newest_first(shifts)) AS age_rank
      FROM shifts raw)
