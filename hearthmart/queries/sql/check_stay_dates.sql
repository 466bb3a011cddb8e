-- uses: dim_resident
SELECT resident_id, admit_date, discharge_date FROM dim_resident WHERE discharge_date < admit_date
