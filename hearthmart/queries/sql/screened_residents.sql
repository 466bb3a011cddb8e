-- uses: typed_snapshots, reporting_period
SELECT *, CASE WHEN acuity_score IS NULL OR acuity_score NOT BETWEEN 1 AND 10 THEN 'acuity_score_out_of_range'
               WHEN discharge_date > (SELECT as_of FROM reporting_period) THEN 'future_dated_discharge'
               WHEN NOT is_known THEN 'unknown_community_id' END AS reject_reason
FROM typed_snapshots
QUALIFY age_rank = min(age_rank) OVER (
    PARTITION BY resident_id, community_id, admit_date, discharge_date, care_level, acuity_score)
