-- uses: costed_shifts, dim_date
WITH worked AS (
    SELECT community_id, month, nullif(employee_id, 'E0000000000') AS own_id,
           min(month) OVER (PARTITION BY community_id, employee_id) AS since,
           max(month) OVER (PARTITION BY community_id, employee_id) AS until
    FROM costed_shifts SEMI JOIN dim_date ON date = shift_date
    WHERE employee_id IS NOT NULL
)
SELECT community_id, month, count(DISTINCT own_id) AS staff,
       if(month = (SELECT first_day FROM reporting_period), NULL,
          count(DISTINCT own_id) FILTER (WHERE month = since)) AS joiners,
       if(last_day(month) = (SELECT as_of FROM reporting_period), NULL,
          count(DISTINCT own_id) FILTER (WHERE month = until)) AS leavers,
       100 * (count(*) - count(own_id)) / count(*) AS agency_shift_pct,
       if(last_day(month) = (SELECT as_of FROM reporting_period), NULL,
          100 * count(DISTINCT own_id) FILTER (WHERE month = until) / nullif(staff, 0)) AS turnover_pct
FROM worked
GROUP BY community_id, month
