WITH followed AS (
    SELECT coalesce(patient_id IN {diabetes_cohort}, false)::INTEGER AS is_diabetic, admitted,
        (coalesce(admitted, DATE '2024-12-31') - entered)::INTEGER AS days
    FROM (
        SELECT patient_id, min(day) AS entered, min(day) FILTER (encounter_class = 'inpatient') AS admitted
        FROM {dated_visits} WHERE year(day) BETWEEN 2015 AND 2024 GROUP BY ALL
    )
),
steps AS (
    SELECT events.is_diabetic, elapsed_days, count(*) AS n_at_risk, n_events
    FROM (
        SELECT is_diabetic, days AS elapsed_days, count(*) AS n_events
        FROM followed WHERE admitted IS NOT NULL GROUP BY ALL
    ) AS events
    JOIN followed ON followed.is_diabetic = events.is_diabetic AND days >= elapsed_days
    GROUP BY ALL
)
SELECT *, product(1 - n_events / n_at_risk) OVER (PARTITION BY is_diabetic ORDER BY elapsed_days) AS survival
FROM steps
