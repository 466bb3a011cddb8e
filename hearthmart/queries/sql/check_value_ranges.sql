-- uses: fact_incident, fact_review, dim_resident
SELECT 'incident_severity_within_1_5' AS check_name, incident_id AS record_id, severity AS value
FROM fact_incident WHERE severity IS NULL OR severity NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'review_rating_within_1_5', review_id, rating FROM fact_review WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'acuity_scores_within_range', resident_id, acuity_score FROM dim_resident WHERE acuity_score NOT BETWEEN 1 AND 10
