-- uses: typed_shifts
WITH versions AS (
    SELECT *, struct_pack(community_id, employee_id, role, shift_date, hours_worked, hourly_rate) AS shift
    FROM typed_shifts
), earlier AS (
    SELECT shift_id, shift AS was FROM versions
    WHERE ingested_at < TIMESTAMP '2025-03-06'
    QUALIFY age_rank = min(age_rank) OVER (PARTITION BY shift_id) AND reject_reason IS NULL
), later AS (
    SELECT shift_id, shift AS becomes FROM versions WHERE age_rank = 1 AND reject_reason IS NULL
)
SELECT shift_id,
       CASE WHEN was IS NULL THEN 'inserted' WHEN becomes IS NULL THEN 'deleted'
            WHEN was IS DISTINCT FROM becomes THEN 'updated' ELSE 'unchanged' END AS action,
       unnest(coalesce(becomes, was))
FROM earlier FULL JOIN later USING (shift_id)
