-- uses: unit_days
SELECT unit_id, community_id, min(date) AS vacant_from, max(date) AS vacant_through, count(*) AS vacant_days,
       max(date) = (SELECT as_of FROM reporting_period) AS still_vacant
FROM (SELECT *, date - (row_number() OVER (PARTITION BY unit_id ORDER BY date))::INT AS run
      FROM unit_days WHERE NOT is_leased)
GROUP BY unit_id, community_id, run
