-- uses: silver_incidents
SELECT community_id, period_start, count(*) AS incident_count,
       count(*) FILTER (WHERE severity IN (4, 5)) AS severe_count, count(DISTINCT resident_id) AS resident_count
FROM (SELECT *, incident_date - unnest(range(28))::INT AS period_start FROM silver_incidents)
WHERE isodow(period_start) = 1
GROUP BY ALL
