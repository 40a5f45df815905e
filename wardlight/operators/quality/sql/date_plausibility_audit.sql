WITH dates(table_name, patient_id, written, day) AS (
    SELECT 'patients', patient_id, birth_date, day FROM {dated_patients}
    UNION ALL SELECT 'conditions', patient_id, onset_date, day FROM {dated_conditions}
    UNION ALL SELECT 'encounters', patient_id, encounter_start, day FROM {dated_encounters}
    UNION ALL SELECT 'observations', patient_id, effective_date, day FROM {dated_observations}
)
SELECT table_name,
    CASE WHEN written IS NULL THEN 'missing'
        WHEN regexp_full_match(written, '\d{4}(-0[1-9]|-1[012])?') THEN 'incomplete'
        WHEN day IS NULL THEN 'invalid'
        WHEN day > DATE '2024-12-31' THEN 'future'
        WHEN day < born THEN 'before_birth'
        ELSE 'ok' END AS verdict,
    count(*) AS n_rows
FROM dates LEFT JOIN {settled_patients} USING (patient_id)
GROUP BY ALL
