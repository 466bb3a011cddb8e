-- uses: unit_days, resident_days
SELECT community_id, month, total_units, coalesce(days, 0) AS resident_days, leased_unit_days, month_end_units,
       100 * coalesce(days, 0) / available AS census_pct, 100 * leased_unit_days / available AS leased_pct,
       100 * month_end_units / total_units AS month_end_pct
FROM (SELECT community_id, month, count(DISTINCT unit_id) AS total_units, count(*) AS available,
             count(*) FILTER (WHERE is_leased) AS leased_unit_days,
             count(*) FILTER (WHERE is_leased AND date = last_day(date)) AS month_end_units
      FROM unit_days GROUP BY ALL)
LEFT JOIN (SELECT community_id, month, count(*) AS days FROM resident_days GROUP BY ALL) USING (community_id, month)
