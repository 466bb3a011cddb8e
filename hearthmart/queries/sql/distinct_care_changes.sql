SELECT resident_id, read_date(raw.change_date) AS change_date, read_level(raw.previous_level) AS previous_level,
       read_level(raw.new_level) AS new_level, reason, source_file, ingested_at
FROM care_changes raw
QUALIFY 1 = row_number() OVER (PARTITION BY resident_id, read_date(raw.change_date), read_level(raw.new_level)
                               ORDER BY newest_first(care_changes))
