-- uses: scoped_requests, incident_days
SELECT request_id, community_id, sum(incidents)::BIGINT AS incident_count, sum(present)::BIGINT AS resident_days,
       round(10000 * sum(incidents) / sum(present)) / 100 AS incidents_per_100_resident_days
FROM scoped_requests
JOIN (SELECT community_id, date, count(*) AS present, sum(incidents) AS incidents FROM incident_days GROUP BY ALL)
    USING (community_id)
WHERE report = 'incidents' AND date BETWEEN first_day AND final_day
GROUP BY ALL
