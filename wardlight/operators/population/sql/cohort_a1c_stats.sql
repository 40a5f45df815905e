SELECT round(avg(a1c_value), 2) AS avg_a1c, round(min(a1c_value), 2) AS min_a1c,
    round(max(a1c_value), 2) AS max_a1c, count(DISTINCT patient_id) AS diabetic_patients_with_a1c
FROM {a1c_trend} WHERE is_diabetic = 1
