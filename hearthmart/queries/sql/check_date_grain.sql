-- uses: dim_date, fact_resident_day, fact_acuity_snapshot
WITH counted (grain, total, different) AS (
    SELECT 'dim_date.date', count(*), count(DISTINCT date) FROM dim_date
    UNION ALL
    SELECT 'fact_resident_day.resident_key+date', count(*), count(DISTINCT row(resident_key, date))
    FROM fact_resident_day
    UNION ALL
    SELECT 'fact_acuity_snapshot.resident_key+snapshot_date', count(*), count(DISTINCT row(resident_key, snapshot_date))
    FROM fact_acuity_snapshot
)
SELECT 'primary_key_uniqueness[' || grain || ']' AS check_name, total AS rows_checked,
       total - different AS duplicate_count, if(total = different, 'pass', 'fail') AS status
FROM counted
