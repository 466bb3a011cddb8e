-- uses: typed_snapshots, dim_community
SELECT row_number() OVER (ORDER BY resident_id) AS resident_key, *
FROM (SELECT * FROM typed_snapshots JOIN dim_community USING (community_id)
      QUALIFY 1 = row_number() OVER (PARTITION BY resident_id ORDER BY export_month DESC NULLS LAST, age_rank))
