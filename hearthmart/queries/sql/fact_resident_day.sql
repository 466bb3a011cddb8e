-- uses: resident_days
SELECT resident_key, community_key, date, resident_care_level_key FROM resident_days
