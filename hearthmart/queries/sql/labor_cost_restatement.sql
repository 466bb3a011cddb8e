-- uses: costed_shifts, dim_date
WITH months AS (
    SELECT date AS month, date + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes FROM dim_date WHERE day = 1
), reported AS (
    SELECT community_id, month, hours_worked * hourly_rate AS cost
    FROM months JOIN typed_shifts ON ingested_at < closes
    QUALIFY age_rank = min(age_rank) OVER (PARTITION BY month, shift_id)
        AND reject_reason IS NULL AND date_trunc('month', shift_date) = month
)
SELECT community_id, month, count(*) FILTER (WHERE at_close) AS reported_shifts,
       count(*) FILTER (WHERE NOT at_close) AS current_shifts,
       coalesce(sum(cost) FILTER (WHERE at_close), 0) AS reported_cost,
       coalesce(sum(cost) FILTER (WHERE NOT at_close), 0) AS current_cost
FROM (SELECT *, true AS at_close FROM reported
      UNION ALL SELECT community_id, month, cost, false FROM costed_shifts SEMI JOIN months USING (month))
GROUP BY ALL
