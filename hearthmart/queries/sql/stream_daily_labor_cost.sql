-- uses: costed_shifts
SELECT community_id, shift_date, count(*) AS shift_count, coalesce(sum(hours_worked), 0) AS total_hours,
       coalesce(sum(cost), 0)::DOUBLE AS labor_cost
FROM costed_shifts
GROUP BY ALL
