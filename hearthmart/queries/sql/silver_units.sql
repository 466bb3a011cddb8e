-- uses: screened_units
SELECT * EXCLUDE (reject_reason, age_rank) FROM screened_units WHERE reject_reason IS NULL
