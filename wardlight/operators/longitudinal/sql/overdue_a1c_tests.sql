WITH last_tests AS (
    SELECT DISTINCT ON (patient_id) patient_id, day, value FROM {dated_observations}
    WHERE loinc_code = '4548-4' AND value BETWEEN 4 AND 14
        AND day <= DATE '2024-12-31' AND status IS DISTINCT FROM 'entered-in-error'
    ORDER BY day DESC, value DESC
)
SELECT patient_id, day::VARCHAR AS last_test_date, value AS last_a1c,
    CASE WHEN day IS NULL THEN onset + 92 WHEN value < 7 THEN day + 183 ELSE day + 92 END::VARCHAR
        AS due_date,
    (DATE '2024-12-31' - due_date::DATE)::INTEGER AS days_overdue
FROM {diabetes_cohort}
SEMI JOIN patients USING (patient_id)
LEFT JOIN (FROM {diabetes_onsets} WHERE onset <= DATE '2024-12-31') USING (patient_id)
LEFT JOIN last_tests USING (patient_id)
WHERE days_overdue > 0 OR due_date IS NULL
