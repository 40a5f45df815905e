WITH results AS (
    FROM {dated_observations}
    WHERE lab_display = 'Creatinine' AND unit = 'mg/dL' AND value BETWEEN 0.4 AND 5.0
)
SELECT today.patient_id, today.effective_date,
    max(today.value) AS peak_value, min(earlier.value) AS baseline_value
FROM results AS today JOIN results AS earlier
    ON today.patient_id = earlier.patient_id AND today.day - earlier.day BETWEEN 1 AND 7
GROUP BY ALL HAVING peak_value >= 1.5 * baseline_value - 1e-9
