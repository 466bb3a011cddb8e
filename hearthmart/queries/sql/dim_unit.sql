-- uses: screened_units, dim_community
SELECT row_number() OVER (ORDER BY unit_id) AS unit_key, unit_id, community_key, unit_type, monthly_rent
FROM (SELECT * FROM screened_units JOIN dim_community USING (community_id)
      QUALIFY 1 = row_number() OVER (PARTITION BY unit_id ORDER BY file_month(source_file) DESC NULLS LAST, age_rank))
