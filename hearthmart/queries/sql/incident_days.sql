-- uses: resident_days, silver_incidents
SELECT community_id, care_level, date, coalesce(incidents, 0) AS incidents
FROM resident_days
LEFT JOIN (SELECT resident_id, incident_date AS date, count(*) AS incidents FROM silver_incidents GROUP BY ALL)
    USING (resident_id, date)
