-- uses: acuity_readings, current_residents
SELECT resident_key, snapshot_date, a.acuity_score
FROM acuity_readings a JOIN current_residents USING (resident_id)
