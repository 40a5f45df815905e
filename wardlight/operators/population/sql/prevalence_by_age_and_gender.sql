WITH banded AS (
    SELECT patient_id, gender,
        if(year(born) <= 2024, least((2024 - year(born)) // 10 * 10, 90), NULL)::INTEGER AS age_band,
        count(*) OVER (PARTITION BY age_band, gender) AS n_patients
    FROM {settled_patients}
)
SELECT condition_display, age_band, gender, n_patients, count(DISTINCT patient_id) AS patients_affected,
    100 * patients_affected / n_patients AS prevalence_pct
FROM banded JOIN conditions USING (patient_id) WHERE condition_display IS NOT NULL
GROUP BY condition_display, age_band, gender, n_patients
