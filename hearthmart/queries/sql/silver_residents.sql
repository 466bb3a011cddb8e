-- uses: screened_residents
SELECT resident_id, community_id, first_name, last_name, dob, gender, admit_date,
       if(discharge_date > (SELECT as_of FROM reporting_period), NULL, discharge_date) AS discharge_date,
       care_level, if(acuity_score BETWEEN 1 AND 10, acuity_score, NULL) AS acuity_score, source_file
FROM screened_residents
WHERE is_known
