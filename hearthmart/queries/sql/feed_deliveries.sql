SELECT delivery_id, file_name, delivered_at, sha256(content) AS content_hash,
       regexp_extract(file_name,
           '^(resident_snapshots|care_changes|incidents|unit_snapshots|leases|shifts|reviews|leads)_', 1) AS feed,
       row_number() OVER (ORDER BY delivered_at, delivery_id) AS turn
FROM export_files
WHERE feed <> '' AND ends_with(file_name, '.csv')
