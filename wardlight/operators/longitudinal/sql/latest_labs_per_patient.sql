WITH latest AS (
    SELECT DISTINCT ON (patient_id, lab_name) patient_id, lab_name, day, value * factor AS result
    FROM {dated_observations} JOIN lab_catalog USING (loinc_code, unit)
    WHERE day IS NOT NULL AND value BETWEEN low_limit AND high_limit
        AND lab_name IN ('Hemoglobin A1c', 'Glucose', 'Creatinine', 'Hemoglobin', 'BUN')
    ORDER BY day DESC, result DESC
)
SELECT patient_id,
    max(result) FILTER (lab_name = 'Hemoglobin A1c') AS a1c,
    max(result) FILTER (lab_name = 'Glucose') AS glucose,
    max(result) FILTER (lab_name = 'Creatinine') AS creatinine,
    max(result) FILTER (lab_name = 'Hemoglobin') AS hemoglobin,
    max(result) FILTER (lab_name = 'BUN') AS bun,
    max(day)::VARCHAR AS last_lab_date
FROM {settled_patients} LEFT JOIN latest USING (patient_id)
GROUP BY ALL
