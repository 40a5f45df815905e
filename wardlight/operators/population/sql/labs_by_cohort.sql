SELECT if(is_diabetic = 1, 'Diabetic', 'Non-diabetic') AS group_, lab_display,
    round(avg(value), 2) AS avg_value, unit, count(*) AS n
FROM {flagged_observations} WHERE lab_display IN ('Hemoglobin A1c', 'Glucose')
GROUP BY ALL
