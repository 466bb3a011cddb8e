-- uses: request_scopes
SELECT request_id, report, s.community_id, period_date, start_date IS NULL AND end_date IS NULL AS is_unlimited,
       coalesce(start_date, DATE '0001-01-01') AS first_day, coalesce(end_date, DATE '9999-12-31') AS final_day
FROM request_scopes s JOIN report_requests USING (request_id)
