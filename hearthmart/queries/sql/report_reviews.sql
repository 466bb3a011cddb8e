-- uses: scoped_requests, silver_reviews
SELECT request_id, community_id, count(*) AS review_count, round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
       round(1000 * count(response_text) / count(*)) / 10 AS response_rate_pct
FROM scoped_requests JOIN silver_reviews USING (community_id)
WHERE report = 'reviews' AND (is_unlimited OR review_date BETWEEN first_day AND final_day)
GROUP BY ALL
