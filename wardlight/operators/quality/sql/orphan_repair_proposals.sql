WITH clues AS (
    SELECT table_name, record_id, patient_id,
        (
            SELECT any_value(patient_id) FROM patients
            WHERE patient_id = regexp_replace(lower(trim(child.patient_id)), '^urn:uuid:', '')
        ) AS by_id,
        (
            SELECT if(count(DISTINCT patient_id) = 1, any_value(patient_id), NULL)
            FROM encounters SEMI JOIN patients USING (patient_id)
            WHERE encounter_id = if(child.table_name = 'observations', child.encounter_id, NULL)
        ) AS by_visit
    FROM {stored_records} AS child ANTI JOIN patients USING (patient_id)
    WHERE table_name != 'patients'
)
SELECT table_name, record_id, patient_id, coalesce(by_id, by_visit) AS proposed_patient_id,
    CASE WHEN by_id IS NOT NULL THEN 'id_spelling' WHEN by_visit IS NOT NULL THEN 'encounter'
        ELSE 'none' END AS basis
FROM clues
