WITH visits AS (
    SELECT encounter_id, list(DISTINCT patient_id) AS owners, count(patient_id) AS n_owners
    FROM encounters GROUP BY ALL
)
SELECT loinc_code,
    CASE WHEN encounter_id IS NULL THEN 'no_link'
        WHEN owners IS NULL THEN 'unknown_encounter'
        WHEN patient_id IS NULL OR n_owners = 0 THEN 'patient_missing'
        WHEN list_contains(owners, patient_id) THEN 'ok'
        ELSE 'other_patient' END AS verdict,
    count(*) AS n_rows
FROM observations LEFT JOIN visits USING (encounter_id)
GROUP BY ALL
