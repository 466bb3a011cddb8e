-- uses: feed_deliveries
SELECT feed, 'source_file_content_revised' AS reason, count(*) AS files_affected, 'high' AS severity,
       'raise_to_client' AS action
FROM (SELECT * FROM feed_deliveries WHERE delivered_at < TIMESTAMP '2025-07-01'
      QUALIFY turn = max(turn) OVER (PARTITION BY file_name)) earlier
JOIN (SELECT * FROM feed_deliveries QUALIFY turn = max(turn) OVER (PARTITION BY file_name)) later
    USING (feed, file_name)
WHERE earlier.content_hash <> later.content_hash
GROUP BY feed
