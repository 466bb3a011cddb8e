-- uses: silver_residents, silver_care_changes, silver_incidents, silver_units
-- uses: silver_leases, silver_shifts, silver_reviews, silver_leads, quarantine_rejects
WITH counted (feed, rows_in, rows_out, rows_newest) AS (VALUES
    ('resident_snapshots', (SELECT count(*) FROM resident_snapshots), (SELECT count(*) FROM silver_residents),
     (SELECT count(*) FROM screened_residents)),
    ('care_changes', (SELECT count(*) FROM care_changes), (SELECT count(*) FROM silver_care_changes),
     (SELECT count(*) FROM distinct_care_changes)),
    ('incidents', (SELECT count(*) FROM incidents), (SELECT count(*) FROM silver_incidents),
     (SELECT count(*) FROM screened_incidents)),
    ('unit_snapshots', (SELECT count(*) FROM unit_snapshots), (SELECT count(*) FROM silver_units),
     (SELECT count(*) FROM screened_units)),
    ('leases', (SELECT count(*) FROM leases), (SELECT count(*) FROM silver_leases),
     (SELECT count(*) FROM screened_leases)),
    ('shifts', (SELECT count(*) FROM shifts), (SELECT count(*) FROM silver_shifts),
     (SELECT count(*) FROM typed_shifts WHERE age_rank = 1)),
    ('reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM silver_reviews),
     (SELECT count(*) FROM screened_reviews)),
    ('leads', (SELECT count(*) FROM leads), (SELECT count(*) FROM silver_leads),
     (SELECT count(*) FROM screened_leads))
), flagged AS (
    SELECT feed, count(*) AS flags,
           count(*) FILTER (WHERE feed <> 'resident_snapshots' OR state IS NULL) AS removals
    FROM quarantine_rejects LEFT JOIN communities USING (community_id)
    GROUP BY ALL
)
SELECT 'row_count_reconciliation[' || feed || ']' AS check_name, rows_in, rows_out,
       rows_in - rows_newest AS rows_superseded, coalesce(removals, 0) AS rows_quarantined,
       coalesce(flags, 0) AS rows_flagged,
       if(rows_in = rows_out + rows_superseded + rows_quarantined, 'pass', 'fail') AS status
FROM counted LEFT JOIN flagged USING (feed)
