-- uses: resident_identity_clusters, resident_days
WITH stays AS (
    SELECT DISTINCT person_id, resident_id, community_id, admit_date, discharge_date
    FROM resident_days JOIN resident_identity_clusters USING (resident_id)
)
SELECT person_id, later.resident_id, later.community_id, later.admit_date,
       max(earlier.discharge_date) AS previous_discharge, later.admit_date - max(earlier.discharge_date) AS days_away
FROM stays later JOIN stays earlier USING (person_id)
WHERE (earlier.admit_date, earlier.resident_id) < (later.admit_date, later.resident_id)
GROUP BY person_id, later.resident_id, later.community_id, later.admit_date
HAVING bool_and(coalesce(earlier.discharge_date <= later.admit_date, false))
