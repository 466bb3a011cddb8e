SELECT review_id, community_id, read_date(raw.review_date) AS review_date, read_whole(raw.rating) AS rating,
       review_text, response_text, read_date(raw.responded_at) AS responded_at, source_file,
       if(community_id IN (SELECT community_id FROM communities), NULL, 'unknown_community_id') AS reject_reason
FROM reviews raw
QUALIFY 1 = row_number() OVER (PARTITION BY review_id ORDER BY newest_first(reviews))
