-- uses: distinct_care_changes
SELECT * EXCLUDE (ingested_at) FROM distinct_care_changes
