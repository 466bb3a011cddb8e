-- uses: current_residents
WITH RECURSIVE people AS (
    SELECT resident_id, dob, community_id, nullif(lower(trim_space(first_name)), '') AS given,
           nullif(lower(trim_space(last_name)), '') AS family
    FROM current_residents
), links AS (
    SELECT a.resident_id AS one, b.resident_id AS other
    FROM people a JOIN people b USING (dob)
    WHERE if(a.given = b.given, 1, 0) + if(a.family = b.family, 1, 0) + if(a.community_id = b.community_id, 1, 0) >= 2
), reachable (resident_id, reached) AS (
    SELECT resident_id, resident_id FROM people
    UNION
    SELECT resident_id, other FROM reachable JOIN links ON one = reached
)
SELECT resident_id, min(reached) AS person_id, count(*) AS id_count FROM reachable GROUP BY ALL
