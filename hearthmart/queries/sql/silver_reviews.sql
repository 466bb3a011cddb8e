-- uses: screened_reviews
SELECT * EXCLUDE (reject_reason) FROM screened_reviews WHERE reject_reason IS NULL
