SELECT condition_display, year, count(*) AS new_patients,
    (sum(count(*)) OVER (PARTITION BY condition_display ORDER BY year))::BIGINT AS cumulative_patients
FROM (
    SELECT condition_display, patient_id, year(min(day))::INTEGER AS year
    FROM {dated_conditions}
    WHERE day IS NOT NULL AND patient_id IS NOT NULL AND condition_display IS NOT NULL
    GROUP BY ALL
)
GROUP BY condition_display, year
