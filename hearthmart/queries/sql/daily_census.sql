-- uses: resident_days, dim_date
SELECT community_id, date, count(resident_id) AS census, count(*) FILTER (WHERE care_level = 'IL') AS il_count,
       count(*) FILTER (WHERE care_level = 'AL') AS al_count, count(*) FILTER (WHERE care_level = 'MC') AS mc_count,
       count(resident_id) FILTER (WHERE care_level IS NULL) AS unknown_count,
       count(*) FILTER (WHERE admit_date = date) AS admissions,
       count(*) FILTER (WHERE discharge_date = date) AS discharges
FROM (SELECT community_id, unnest((SELECT list(date) FROM dim_date)) AS date
      FROM (SELECT DISTINCT community_id FROM current_residents))
LEFT JOIN resident_days USING (community_id, date)
GROUP BY community_id, date
