-- uses: silver_incidents, acuity_readings
WITH falls AS (SELECT * FROM silver_incidents WHERE lower(trim(incident_type, ' ')) = 'fall')
SELECT f.incident_id, f.resident_id, f.community_id, f.incident_date, count(*) AS prior_falls,
       min(f.incident_date - earlier.incident_date) AS days_since_last,
       (SELECT arg_max(a.acuity_score, snapshot_date) FROM acuity_readings a
        WHERE a.resident_id = f.resident_id AND snapshot_date <= f.incident_date) AS acuity_score
FROM falls f JOIN falls earlier ON earlier.resident_id = f.resident_id
WHERE f.incident_date - earlier.incident_date BETWEEN 1 AND 30
GROUP BY f.incident_id, f.resident_id, f.community_id, f.incident_date
