SELECT min(file_month(file_name)) AS first_day, last_day(max(file_month(file_name))) AS as_of
FROM source_files
