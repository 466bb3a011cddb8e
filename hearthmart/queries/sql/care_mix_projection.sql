-- uses: resident_days, dim_date
WITH RECURSIVE month_ends AS (
    SELECT resident_id, community_id, date, coalesce(care_level, 'unknown') AS care_state
    FROM resident_days SEMI JOIN dim_date USING (date)
    WHERE date = last_day(date)
), moves AS (
    SELECT a.care_state, coalesce(b.care_state, 'out') AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY a.care_state) AS share
    FROM month_ends a LEFT JOIN month_ends b ON a.resident_id = b.resident_id AND b.date = last_day(a.date + 1)
    WHERE a.date < (SELECT as_of FROM reporting_period)
    GROUP BY 1, 2
), projected (community_id, months_ahead, care_state, expected) AS (
    SELECT community_id, 0, care_state, count(*)::DOUBLE
    FROM month_ends WHERE date = (SELECT as_of FROM reporting_period)
    GROUP BY community_id, care_state
    UNION ALL
    SELECT community_id, months_ahead + 1, coalesce(next_state, care_state), sum(expected * coalesce(share, 1))
    FROM projected LEFT JOIN moves USING (care_state)
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
)
SELECT community_id, months_ahead, care_state, coalesce(expected, 0) AS expected_residents
FROM (SELECT DISTINCT community_id, months_ahead, unnest(['IL', 'AL', 'MC', 'unknown', 'out']) AS care_state
      FROM projected WHERE months_ahead > 0)
LEFT JOIN projected USING (community_id, months_ahead, care_state)
