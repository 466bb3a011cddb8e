-- uses: dim_date
WITH landed AS (
    SELECT 'resident_snapshots' AS feed, source_file FROM resident_snapshots
    UNION ALL SELECT 'care_changes', source_file FROM care_changes
    UNION ALL SELECT 'incidents', source_file FROM incidents
    UNION ALL SELECT 'unit_snapshots', source_file FROM unit_snapshots
    UNION ALL SELECT 'leases', source_file FROM leases
    UNION ALL SELECT 'shifts', source_file FROM shifts
    UNION ALL SELECT 'reviews', source_file FROM reviews
    UNION ALL SELECT 'leads', source_file FROM leads
), counted AS (
    SELECT feed, month,
           (SELECT count(*) FROM source_files
            WHERE starts_with(file_name, feed || '_') AND file_month(file_name) = month) AS file_count,
           (SELECT count(*) FROM landed WHERE landed.feed = due.feed AND file_month(source_file) = month) AS row_count
    FROM (SELECT date AS month,
                 unnest(['resident_snapshots', 'care_changes', 'incidents', 'unit_snapshots', 'leases', 'shifts',
                         'reviews', 'leads']) AS feed
          FROM dim_date WHERE day = 1) due
)
SELECT *, CASE WHEN file_count + row_count = 0 THEN 'missing' WHEN row_count = 0 THEN 'empty'
               WHEN row_count < (SELECT median(other.row_count) / 2 FROM counted other
                                 WHERE other.feed = counted.feed AND other.row_count > 0) THEN 'thin'
               ELSE 'ok' END AS status
FROM counted
