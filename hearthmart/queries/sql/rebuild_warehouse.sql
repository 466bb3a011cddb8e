-- uses: silver_residents, silver_care_changes, silver_incidents, silver_units
-- uses: silver_leases, silver_shifts, silver_reviews, silver_leads, quarantine_rejects
-- uses: silver_resident_history, dim_date
-- uses: fact_resident_day, fact_acuity_snapshot, fact_lease, fact_labor, fact_incident, fact_review, fact_lead
SELECT * FROM (VALUES
    ('silver', 'silver_residents', (SELECT count(*) FROM silver_residents)),
    ('silver', 'silver_care_changes', (SELECT count(*) FROM silver_care_changes)),
    ('silver', 'silver_incidents', (SELECT count(*) FROM silver_incidents)),
    ('silver', 'silver_units', (SELECT count(*) FROM silver_units)),
    ('silver', 'silver_leases', (SELECT count(*) FROM silver_leases)),
    ('silver', 'silver_shifts', (SELECT count(*) FROM silver_shifts)),
    ('silver', 'silver_reviews', (SELECT count(*) FROM silver_reviews)),
    ('silver', 'silver_leads', (SELECT count(*) FROM silver_leads)),
    ('silver', 'silver_resident_history', (SELECT count(*) FROM silver_resident_history)),
    ('rejects', 'resident_snapshots', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'resident_snapshots')),
    ('rejects', 'care_changes', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'care_changes')),
    ('rejects', 'incidents', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'incidents')),
    ('rejects', 'unit_snapshots', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'unit_snapshots')),
    ('rejects', 'leases', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'leases')),
    ('rejects', 'shifts', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'shifts')),
    ('rejects', 'reviews', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'reviews')),
    ('rejects', 'leads', (SELECT count(*) FROM quarantine_rejects WHERE feed = 'leads')),
    ('gold', 'dim_community', (SELECT count(*) FROM dim_community)),
    ('gold', 'dim_resident', (SELECT count(*) FROM dim_resident)),
    ('gold', 'dim_resident_care_level', (SELECT count(*) FROM dim_resident_care_level)),
    ('gold', 'dim_unit', (SELECT count(*) FROM dim_unit)),
    ('gold', 'dim_employee', (SELECT count(*) FROM dim_employee)),
    ('gold', 'dim_date', (SELECT count(*) FROM dim_date)),
    ('gold', 'fact_resident_day', (SELECT count(*) FROM fact_resident_day)),
    ('gold', 'fact_acuity_snapshot', (SELECT count(*) FROM fact_acuity_snapshot)),
    ('gold', 'fact_lease', (SELECT count(*) FROM fact_lease)),
    ('gold', 'fact_labor', (SELECT count(*) FROM fact_labor)),
    ('gold', 'fact_incident', (SELECT count(*) FROM fact_incident)),
    ('gold', 'fact_review', (SELECT count(*) FROM fact_review)),
    ('gold', 'fact_lead', (SELECT count(*) FROM fact_lead))
) AS written (layer, table_name, row_count)
