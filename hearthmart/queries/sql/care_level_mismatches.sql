-- uses: resident_days
SELECT resident_id, community_id, date AS snapshot_date, snapshot_level, care_level AS history_level
FROM (SELECT resident_id, last_day(export_month) AS date, care_level AS snapshot_level
      FROM typed_snapshots
      WHERE is_known
      QUALIFY age_rank = min(age_rank) OVER (PARTITION BY resident_id, export_month))
JOIN resident_days USING (resident_id, date)
WHERE snapshot_level <> care_level
