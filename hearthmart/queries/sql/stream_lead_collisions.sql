SELECT lead_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count, min(source_file) AS first_file,
       max(source_file) AS last_file,
       count(DISTINCT row(community_id, lead_source, created_date, tour_date, deposit_date, move_in_date, status,
                          lost_reason)) > 1 AS is_conflicting
FROM leads
GROUP BY ALL
HAVING count(*) > 1
