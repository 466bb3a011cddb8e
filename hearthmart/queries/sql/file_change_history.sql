-- uses: feed_deliveries
SELECT delivery_id, feed, file_name, content_hash,
       CASE WHEN content_hash IS NULL THEN 'removed' WHEN earlier IS NULL THEN 'new'
            WHEN earlier = content_hash THEN 'unchanged' ELSE 'updated' END AS status
FROM (SELECT *, lag(content_hash IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY turn) AS earlier
      FROM feed_deliveries)
