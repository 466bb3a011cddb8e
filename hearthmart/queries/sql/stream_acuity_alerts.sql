-- uses: acuity_pairs
SELECT * FROM acuity_pairs
QUALIFY 1 = row_number() OVER (PARTITION BY resident_id, to_date ORDER BY from_score, from_date)
