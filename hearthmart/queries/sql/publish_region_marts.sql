-- uses: dim_community, dim_date, dim_resident, dim_resident_care_level, dim_unit, dim_employee
-- uses: fact_resident_day, fact_acuity_snapshot, fact_lease, fact_labor, fact_incident, fact_review, fact_lead
WITH resident AS (SELECT resident_key, resident_id, region AS resident_region FROM dim_resident JOIN dim_community USING (community_key)),
unit AS (SELECT unit_key, region AS unit_region FROM dim_unit JOIN dim_community USING (community_key)),
by_community AS (
    SELECT 'dim_community' AS table_name, community_key, NULL::BIGINT AS resident_key, NULL::BIGINT AS unit_key FROM dim_community
    UNION ALL SELECT 'dim_resident', community_key, NULL, NULL FROM dim_resident
    UNION ALL SELECT 'dim_unit', community_key, NULL, NULL FROM dim_unit
    UNION ALL SELECT 'fact_resident_day', community_key, resident_key, NULL FROM fact_resident_day
    UNION ALL SELECT 'fact_lease', community_key, resident_key, unit_key FROM fact_lease
    UNION ALL SELECT 'fact_labor', community_key, NULL, NULL FROM fact_labor
    UNION ALL SELECT 'fact_incident', community_key, resident_key, NULL FROM fact_incident
    UNION ALL SELECT 'fact_review', community_key, NULL, NULL FROM fact_review
    UNION ALL SELECT 'fact_lead', community_key, NULL, NULL FROM fact_lead),
held AS (
    SELECT region, table_name, ((resident_region <> region) IS TRUE)::INT + ((unit_region <> region) IS TRUE)::INT AS masked
    FROM by_community JOIN dim_community USING (community_key) LEFT JOIN resident USING (resident_key) LEFT JOIN unit USING (unit_key)
    UNION ALL SELECT region, 'dim_date', 0 FROM dim_date, (SELECT DISTINCT region FROM communities)
    UNION ALL SELECT resident_region, 'dim_resident_care_level', 0 FROM dim_resident_care_level JOIN resident USING (resident_id)
    UNION ALL SELECT resident_region, 'fact_acuity_snapshot', 0 FROM fact_acuity_snapshot JOIN resident USING (resident_key)
    UNION ALL SELECT worked.region, 'dim_employee', (worked.region <> latest.region)::INT
              FROM (SELECT DISTINCT employee_key, region FROM fact_labor JOIN dim_community USING (community_key)) worked
              JOIN dim_employee USING (employee_key) JOIN dim_community latest ON latest.community_key = latest_community_key)
SELECT region, table_name, count(masked) AS row_count, coalesce(sum(masked), 0)::BIGINT AS masked_keys
FROM (SELECT DISTINCT region, unnest(['dim_community', 'dim_date', 'dim_resident', 'dim_resident_care_level', 'dim_unit',
                                      'dim_employee', 'fact_resident_day', 'fact_acuity_snapshot', 'fact_lease',
                                      'fact_labor', 'fact_incident', 'fact_review', 'fact_lead']) AS table_name
      FROM communities)
LEFT JOIN held USING (region, table_name)
GROUP BY ALL
