-- uses: dim_resident
SELECT d.*, date_trunc('month', date)::DATE AS month, resident_care_level_key, v.care_level
FROM (SELECT resident_key, resident_id, community_key, community_id, admit_date, discharge_date,
             unnest(generate_series(admit_date, coalesce(discharge_date, (SELECT as_of FROM reporting_period)),
                                    INTERVAL 1 DAY))::DATE AS date
      FROM dim_resident JOIN dim_community USING (community_key)) d
LEFT JOIN dim_resident_care_level v
  ON v.resident_id = d.resident_id AND effective_date <= date AND date < coalesce(end_date, DATE '9999-12-31')
