-- uses: silver_incidents, current_residents
SELECT incident_id, resident_key, c.community_key, incident_date, incident_type, severity, reported_by
FROM silver_incidents JOIN dim_community c USING (community_id) LEFT JOIN current_residents USING (resident_id)
