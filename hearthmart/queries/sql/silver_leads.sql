-- uses: screened_leads
SELECT * EXCLUDE (reject_reason) FROM screened_leads WHERE reject_reason IS NULL
