-- uses: silver_reviews, dim_community
SELECT review_id, community_key, review_date, rating, response_text IS NOT NULL AS has_response, responded_at
FROM silver_reviews JOIN dim_community USING (community_id)
