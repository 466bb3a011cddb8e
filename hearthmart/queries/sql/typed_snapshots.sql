SELECT resident_id, community_id, first_name, last_name, read_date(raw.dob) AS dob, gender,
       read_date(raw.admit_date) AS admit_date, read_date(raw.discharge_date) AS discharge_date,
       read_level(raw.care_level) AS care_level, read_whole(raw.acuity_score) AS acuity_score, source_file,
       file_month(source_file) AS export_month,
       coalesce(community_id IN (SELECT community_id FROM communities), false) AS is_known,
       row_number() OVER (ORDER BY newest_first(resident_snapshots)) AS age_rank
FROM resident_snapshots raw
