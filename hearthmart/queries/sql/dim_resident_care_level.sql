-- uses: current_residents, distinct_care_changes
WITH dated AS (
    SELECT *, row_number() OVER along AS event_no, lead(change_date) OVER along AS next_date
    FROM distinct_care_changes
    WHERE change_date IS NOT NULL
    WINDOW along AS (PARTITION BY resident_id ORDER BY change_date, ingested_at, source_file, new_level NULLS FIRST)
), versions AS (
    SELECT resident_id, new_level AS care_level, change_date AS effective_date, next_date AS end_date,
           reason AS change_reason, event_no
    FROM dated
    UNION ALL
    SELECT resident_id, previous_level, admit_date, change_date,
           'Admission (opening balance, backfilled from earliest recorded change''s previous_level)', 0
    FROM dated JOIN current_residents USING (resident_id)
    WHERE event_no = 1 AND previous_level IS NOT NULL AND change_date > admit_date
    UNION ALL
    SELECT resident_id, care_level, admit_date, NULL, 'Admission (no recorded change events in window)', 0
    FROM current_residents ANTI JOIN dated USING (resident_id)
    WHERE care_level IS NOT NULL
)
SELECT row_number() OVER (ORDER BY resident_id, effective_date, event_no) AS resident_care_level_key,
       resident_id, care_level, effective_date, end_date, end_date IS NULL AS is_current, change_reason
FROM versions
