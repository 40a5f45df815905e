-- Per patient id, everything that the models report beside their estimates.
WITH people AS (
    SELECT patient_id, true AS known,
        if(count(day) > 0, least(greatest(2024 - year(min(day)), 0), 90), NULL) AS age,
        max(if(gender = 'female', 1, 0)) AS is_female
    FROM {dated_patients} GROUP BY patient_id
),
visits AS (
    SELECT patient_id, count(*) AS n, count(*) FILTER (year(day) < 2024) AS n_prior,
        max(if(year(day) = 2024 AND encounter_class IN ('emergency', 'inpatient'), 1, 0)) AS acute
    FROM {dated_encounters} GROUP BY patient_id
),
labs AS (
    SELECT patient_id,
        avg(value) FILTER (loinc_code = '4548-4' AND value BETWEEN 4 AND 14) AS a1c,
        avg(value) FILTER (lab_display = 'Glucose' AND value BETWEEN 60 AND 400) AS glucose,
        avg(value) FILTER (lab_display = 'Creatinine' AND value BETWEEN 0.4 AND 5) AS creatinine,
        avg(value) FILTER (lab_display = 'Hemoglobin' AND value BETWEEN 7 AND 18) AS hemoglobin
    FROM observations GROUP BY patient_id
)
SELECT patient_id, known, age, is_female, a1c, glucose, creatinine, hemoglobin,
    glucose + creatinine + hemoglobin IS NOT NULL AS has_profile,
    coalesce(n, 0) AS n_encounters,
    coalesce(n_prior, 0) AS prior_encounters,
    coalesce(acute, 0) AS had_acute,
    coalesce(patient_id IN {diabetes_cohort}, false)::INTEGER AS is_diabetic
FROM people FULL JOIN labs USING (patient_id) LEFT JOIN visits USING (patient_id)
WHERE patient_id IS NOT NULL
