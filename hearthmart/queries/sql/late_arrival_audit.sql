SELECT feed, source_file, count(*) FILTER (WHERE months = 0) AS on_time_rows,
       count(*) FILTER (WHERE months > 0) AS late_rows, count(*) FILTER (WHERE months < 0) AS early_rows,
       count(*) FILTER (WHERE months IS NULL) AS undated_rows,
       coalesce(max(months) FILTER (WHERE months > 0), 0)::INT AS max_months_late
FROM (SELECT *, date_diff('month', read_date(happened), file_month(source_file)) AS months
      FROM (SELECT 'care_changes' AS feed, source_file, change_date AS happened FROM care_changes
            UNION ALL SELECT 'incidents', source_file, incident_date FROM incidents
            UNION ALL SELECT 'shifts', source_file, shift_date FROM shifts
            UNION ALL SELECT 'reviews', source_file, review_date FROM reviews
            UNION ALL SELECT 'leads', source_file, created_date FROM leads))
GROUP BY ALL
