-- uses: screened_incidents
SELECT * EXCLUDE (reject_reason) FROM screened_incidents WHERE reject_reason IS NULL
