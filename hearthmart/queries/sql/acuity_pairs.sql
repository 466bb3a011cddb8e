-- uses: acuity_readings
SELECT resident_id, a.snapshot_date AS from_date, a.acuity_score AS from_score, b.snapshot_date AS to_date,
       b.acuity_score AS to_score, b.acuity_score - a.acuity_score AS score_increase
FROM acuity_readings a JOIN acuity_readings b USING (resident_id)
WHERE to_date - from_date BETWEEN 1 AND 90 AND score_increase >= 2
