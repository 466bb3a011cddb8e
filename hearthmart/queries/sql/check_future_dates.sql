-- uses: fact_incident, fact_review, fact_lease, fact_labor, fact_lead, dim_resident
SELECT table_name, column_name, count(*) AS future_rows, as_of AS as_of_date
FROM (SELECT 'fact_incident' AS table_name, 'incident_date' AS column_name, incident_date AS date FROM fact_incident
      UNION ALL SELECT 'fact_review', 'review_date', review_date FROM fact_review
      UNION ALL SELECT 'fact_lease', 'move_in_date', move_in_date FROM fact_lease
      UNION ALL SELECT 'fact_labor', 'shift_date', shift_date FROM fact_labor
      UNION ALL SELECT 'fact_lead', 'created_date', created_date FROM fact_lead
      UNION ALL SELECT 'dim_resident', 'discharge_date', discharge_date FROM dim_resident)
JOIN reporting_period ON date > as_of
GROUP BY ALL
