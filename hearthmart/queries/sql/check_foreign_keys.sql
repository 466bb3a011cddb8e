-- uses: fact_resident_day, fact_acuity_snapshot, fact_lease, fact_labor, fact_incident, fact_review, fact_lead
WITH counted (pointer, total, filled, resolved) AS (
    SELECT 'fact_lease.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM fact_lease
    UNION ALL
    SELECT 'fact_labor.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM fact_labor
    UNION ALL
    SELECT 'fact_incident.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM fact_incident
    UNION ALL
    SELECT 'fact_review.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM fact_review
    UNION ALL
    SELECT 'fact_lead.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM fact_lead
    UNION ALL
    SELECT 'fact_resident_day.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM fact_resident_day
    UNION ALL
    SELECT 'dim_unit.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM dim_unit
    UNION ALL
    SELECT 'dim_resident.community_key', count(*), count(community_key),
           count(*) FILTER (WHERE community_key IN (SELECT d.community_key FROM dim_community d))
    FROM dim_resident
    UNION ALL
    SELECT 'dim_employee.latest_community_key', count(*), count(latest_community_key),
           count(*) FILTER (WHERE latest_community_key IN (SELECT d.community_key FROM dim_community d))
    FROM dim_employee
    UNION ALL
    SELECT 'fact_lease.resident_key', count(*), count(resident_key),
           count(*) FILTER (WHERE resident_key IN (SELECT d.resident_key FROM dim_resident d))
    FROM fact_lease
    UNION ALL
    SELECT 'fact_incident.resident_key', count(*), count(resident_key),
           count(*) FILTER (WHERE resident_key IN (SELECT d.resident_key FROM dim_resident d))
    FROM fact_incident
    UNION ALL
    SELECT 'fact_resident_day.resident_key', count(*), count(resident_key),
           count(*) FILTER (WHERE resident_key IN (SELECT d.resident_key FROM dim_resident d))
    FROM fact_resident_day
    UNION ALL
    SELECT 'fact_acuity_snapshot.resident_key', count(*), count(resident_key),
           count(*) FILTER (WHERE resident_key IN (SELECT d.resident_key FROM dim_resident d))
    FROM fact_acuity_snapshot
    UNION ALL
    SELECT 'fact_lease.unit_key', count(*), count(unit_key),
           count(*) FILTER (WHERE unit_key IN (SELECT d.unit_key FROM dim_unit d))
    FROM fact_lease
    UNION ALL
    SELECT 'fact_labor.employee_key', count(*), count(employee_key),
           count(*) FILTER (WHERE employee_key IN (SELECT d.employee_key FROM dim_employee d))
    FROM fact_labor
    UNION ALL
    SELECT 'fact_resident_day.resident_care_level_key', count(*), count(resident_care_level_key),
           count(*) FILTER (WHERE resident_care_level_key IN (
               SELECT d.resident_care_level_key FROM dim_resident_care_level d))
    FROM fact_resident_day
)
SELECT 'referential_integrity[' || pointer || ']' AS check_name, total AS rows_checked, total - filled AS null_rows,
       filled - resolved AS orphan_rows, if(filled = resolved, 'pass', 'fail') AS status
FROM counted
