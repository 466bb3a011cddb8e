-- uses: dim_resident_care_level
WITH changes AS (
    SELECT * FROM dim_resident_care_level
    WHERE care_level IS NOT NULL AND effective_date < coalesce(end_date, DATE '9999-12-31')
    QUALIFY care_level IS DISTINCT FROM lag(care_level) OVER (PARTITION BY resident_id ORDER BY resident_care_level_key)
), moves AS (
    SELECT resident_id, date_trunc('month', effective_date)::DATE AS month, lag(care_level) OVER along AS from_level,
           care_level AS to_level, effective_date - lag(effective_date) OVER along AS days
    FROM changes
    WINDOW along AS (PARTITION BY resident_id ORDER BY resident_care_level_key)
)
SELECT month, from_level, to_level, count(*) AS transitions, count(DISTINCT resident_id) AS residents,
       avg(days) AS avg_days_before
FROM moves
WHERE from_level IS NOT NULL
GROUP BY ALL
