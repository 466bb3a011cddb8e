-- uses: dim_resident
WITH stays AS (
    SELECT * FROM (
        SELECT care_level, discharge_date IS NOT NULL AS ended,
               coalesce(discharge_date, (SELECT as_of FROM reporting_period)) - admit_date AS days,
               greatest((SELECT first_day FROM reporting_period) - admit_date, 0) AS entry
        FROM dim_resident)
    WHERE days >= entry
), steps AS (
    SELECT care_level, days AS stay_day,
           (SELECT count(*) FROM stays other
            WHERE other.care_level IS NOT DISTINCT FROM s.care_level AND s.days BETWEEN other.entry AND other.days)
               AS at_risk,
           count(*) AS discharges
    FROM stays s
    WHERE ended
    GROUP BY care_level, days
)
SELECT *, product(1 - discharges / at_risk) OVER (PARTITION BY care_level ORDER BY stay_day) AS survival FROM steps
