-- uses: screened_leases
SELECT * EXCLUDE (reject_reason) FROM screened_leases WHERE reject_reason IS NULL
