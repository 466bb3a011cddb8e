WITH counted (feed, column_name, total, filled, readable) AS (
    SELECT 'resident_snapshots', 'dob', count(*), count(dob),
        count(read_date(dob)) FROM resident_snapshots
    UNION ALL SELECT 'resident_snapshots', 'admit_date', count(*), count(admit_date),
        count(read_date(admit_date)) FROM resident_snapshots
    UNION ALL SELECT 'resident_snapshots', 'discharge_date', count(*), count(discharge_date),
        count(read_date(discharge_date)) FROM resident_snapshots
    UNION ALL SELECT 'resident_snapshots', 'care_level', count(*), count(care_level),
        count(read_level(care_level)) FROM resident_snapshots
    UNION ALL SELECT 'resident_snapshots', 'acuity_score', count(*), count(acuity_score),
        count(read_whole(acuity_score)) FROM resident_snapshots
    UNION ALL SELECT 'care_changes', 'change_date', count(*), count(change_date),
        count(read_date(change_date)) FROM care_changes
    UNION ALL SELECT 'care_changes', 'previous_level', count(*), count(previous_level),
        count(read_level(previous_level)) FROM care_changes
    UNION ALL SELECT 'care_changes', 'new_level', count(*), count(new_level),
        count(read_level(new_level)) FROM care_changes
    UNION ALL SELECT 'incidents', 'incident_date', count(*), count(incident_date),
        count(read_date(incident_date)) FROM incidents
    UNION ALL SELECT 'incidents', 'severity', count(*), count(severity),
        count(read_whole(severity)) FROM incidents
    UNION ALL SELECT 'unit_snapshots', 'monthly_rent', count(*), count(monthly_rent),
        count(read_whole(monthly_rent)) FROM unit_snapshots
    UNION ALL SELECT 'unit_snapshots', 'snapshot_date', count(*), count(snapshot_date),
        count(read_date(snapshot_date)) FROM unit_snapshots
    UNION ALL SELECT 'leases', 'move_in_date', count(*), count(move_in_date),
        count(read_date(move_in_date)) FROM leases
    UNION ALL SELECT 'leases', 'move_out_date', count(*), count(move_out_date),
        count(read_date(move_out_date)) FROM leases
    UNION ALL SELECT 'leases', 'monthly_rate', count(*), count(monthly_rate),
        count(read_whole(monthly_rate)) FROM leases
    UNION ALL SELECT 'shifts', 'shift_date', count(*), count(shift_date),
        count(read_date(shift_date)) FROM shifts
    UNION ALL SELECT 'shifts', 'hours_worked', count(*), count(hours_worked),
        count(read_number(hours_worked)) FROM shifts
    UNION ALL SELECT 'shifts', 'hourly_rate', count(*), count(hourly_rate),
        count(read_rate(hourly_rate)) FROM shifts
    UNION ALL SELECT 'reviews', 'review_date', count(*), count(review_date),
        count(read_date(review_date)) FROM reviews
    UNION ALL SELECT 'reviews', 'rating', count(*), count(rating),
        count(read_whole(rating)) FROM reviews
    UNION ALL SELECT 'reviews', 'responded_at', count(*), count(responded_at),
        count(read_date(responded_at)) FROM reviews
    UNION ALL SELECT 'leads', 'created_date', count(*), count(created_date),
        count(read_date(created_date)) FROM leads
    UNION ALL SELECT 'leads', 'tour_date', count(*), count(tour_date),
        count(read_date(tour_date)) FROM leads
    UNION ALL SELECT 'leads', 'deposit_date', count(*), count(deposit_date),
        count(read_date(deposit_date)) FROM leads
    UNION ALL SELECT 'leads', 'move_in_date', count(*), count(move_in_date),
        count(read_date(move_in_date)) FROM leads
)
SELECT feed, column_name, total - filled AS null_rows, filled - readable AS unreadable_rows, readable AS readable_rows
FROM counted
