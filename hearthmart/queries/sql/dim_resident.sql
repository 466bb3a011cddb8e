-- uses: dim_resident_care_level, reporting_period
SELECT resident_key, r.resident_id, community_key, first_name, last_name, dob, gender, admit_date,
       if(discharge_date > (SELECT as_of FROM reporting_period), NULL, discharge_date) AS discharge_date,
       coalesce(v.care_level, r.care_level) AS care_level,
       if(acuity_score BETWEEN 1 AND 10, acuity_score, NULL) AS acuity_score
FROM current_residents r
LEFT JOIN (SELECT * FROM dim_resident_care_level WHERE is_current) v USING (resident_id)
