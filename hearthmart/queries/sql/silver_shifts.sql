-- uses: typed_shifts
SELECT * EXCLUDE (reject_reason, age_rank, ingested_at)
FROM typed_shifts
WHERE age_rank = 1 AND reject_reason IS NULL
