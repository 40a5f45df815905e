SELECT patient_id, count(DISTINCT day) AS n_days,
    list_sort(list(DISTINCT day))[2]::VARCHAR AS confirmed_on, max(value) AS max_a1c
FROM {a1c_tests} SEMI JOIN patients USING (patient_id) ANTI JOIN {diabetes_cohort} USING (patient_id)
WHERE value >= 6.5
GROUP BY patient_id HAVING n_days >= 2
