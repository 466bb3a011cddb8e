-- uses: screened_residents, screened_incidents, screened_units, screened_leases
-- uses: typed_shifts, screened_reviews, screened_leads
SELECT * FROM (
    SELECT 'resident_snapshots' AS feed, resident_id AS record_id, source_file, community_id, reject_reason
    FROM screened_residents
    UNION ALL SELECT 'incidents', incident_id, source_file, community_id, reject_reason FROM screened_incidents
    UNION ALL SELECT 'unit_snapshots', unit_id, source_file, community_id, reject_reason FROM screened_units
    UNION ALL SELECT 'leases', lease_id, source_file, community_id, reject_reason FROM screened_leases
    UNION ALL SELECT 'shifts', shift_id, source_file, community_id, reject_reason FROM typed_shifts WHERE age_rank = 1
    UNION ALL SELECT 'reviews', review_id, source_file, community_id, reject_reason FROM screened_reviews
    UNION ALL SELECT 'leads', lead_id, source_file, community_id, reject_reason FROM screened_leads)
WHERE reject_reason IS NOT NULL
