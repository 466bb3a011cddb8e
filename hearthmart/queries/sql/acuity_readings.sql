-- uses: typed_snapshots
SELECT resident_id, last_day(export_month) AS snapshot_date, arg_min(acuity_score, age_rank) AS acuity_score
FROM typed_snapshots
WHERE is_known AND export_month IS NOT NULL AND acuity_score BETWEEN 1 AND 10
GROUP BY ALL
