-- uses: dim_resident, fact_lease, fact_labor, fact_incident, fact_review, fact_lead
WITH counted (check_name, total, different) AS (
    SELECT 'primary_key_uniqueness[dim_community.community_key]',
           count(*), count(DISTINCT row(community_key)) FROM dim_community
    UNION ALL
    SELECT 'primary_key_uniqueness[dim_resident.resident_key]',
           count(*), count(DISTINCT row(resident_key)) FROM dim_resident
    UNION ALL
    SELECT 'primary_key_uniqueness[dim_resident_care_level.resident_care_level_key]',
           count(*), count(DISTINCT row(resident_care_level_key)) FROM dim_resident_care_level
    UNION ALL
    SELECT 'primary_key_uniqueness[dim_unit.unit_key]',
           count(*), count(DISTINCT row(unit_key)) FROM dim_unit
    UNION ALL
    SELECT 'primary_key_uniqueness[dim_employee.employee_key]',
           count(*), count(DISTINCT row(employee_key)) FROM dim_employee
    UNION ALL
    SELECT 'primary_key_uniqueness[fact_lease.lease_id]',
           count(*), count(DISTINCT row(lease_id)) FROM fact_lease
    UNION ALL
    SELECT 'primary_key_uniqueness[fact_labor.shift_id]',
           count(*), count(DISTINCT row(shift_id)) FROM fact_labor
    UNION ALL
    SELECT 'primary_key_uniqueness[fact_incident.incident_id]',
           count(*), count(DISTINCT row(incident_id)) FROM fact_incident
    UNION ALL
    SELECT 'primary_key_uniqueness[fact_review.review_id]',
           count(*), count(DISTINCT row(review_id)) FROM fact_review
    UNION ALL
    SELECT 'primary_key_uniqueness[fact_lead.lead_id]',
           count(*), count(DISTINCT row(lead_id)) FROM fact_lead
    UNION ALL
    SELECT 'natural_key_uniqueness[dim_community.community_id]',
           count(*), count(DISTINCT row(community_id)) FROM dim_community
    UNION ALL
    SELECT 'natural_key_uniqueness[dim_resident.resident_id]',
           count(*), count(DISTINCT row(resident_id)) FROM dim_resident
    UNION ALL
    SELECT 'natural_key_uniqueness[dim_unit.unit_id]',
           count(*), count(DISTINCT row(unit_id)) FROM dim_unit
    UNION ALL
    SELECT 'natural_key_uniqueness[dim_employee.employee_id]',
           count(*), count(DISTINCT row(employee_id)) FROM dim_employee
    UNION ALL
    SELECT 'natural_key_uniqueness[dim_resident_care_level.resident_id+effective_date]',
           count(*), count(DISTINCT row(resident_id, effective_date)) FROM dim_resident_care_level
)
SELECT check_name, total AS rows_checked, total - different AS duplicate_count,
       if(total = different, 'pass', 'fail') AS status
FROM counted
