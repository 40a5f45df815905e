SELECT left(effective_date, 4) AS year, coalesce(patient_id IN {diabetes_cohort}, false)::INTEGER AS is_diabetic,
    count(*) AS n_results, count(DISTINCT patient_id) AS n_patients, avg(value) FILTER (NOT isnan(value)) AS mean_a1c
FROM {apply_lab_feed} SEMI JOIN patients USING (patient_id)
WHERE loinc_code = '4548-4' AND effective_date IS NOT NULL
GROUP BY 1, 2
