WITH own_faults AS (
    SELECT table_name, record_id, patient_id, encounter_id,
        CASE WHEN record_id IS NULL THEN 'missing_id'
            WHEN count(*) OVER (PARTITION BY table_name, record_id) > 1 THEN 'conflicting_id'
            WHEN patient_id IS NULL THEN 'missing_patient' END AS fault
    FROM (SELECT DISTINCT * FROM {stored_records})
),
patient_faults AS (
    SELECT * REPLACE (coalesce(fault, CASE WHEN patient_id NOT IN (
        SELECT record_id FROM own_faults WHERE table_name = 'patients' AND fault IS NULL
    ) THEN 'unknown_patient' END) AS fault)
    FROM own_faults
),
judged AS (
    SELECT table_name, record_id, patient_id,
        coalesce(fault, CASE WHEN encounter_id IS NOT NULL AND encounter_id NOT IN (
            SELECT record_id FROM patient_faults WHERE table_name = 'encounters' AND fault IS NULL
        ) THEN 'unknown_encounter' END) AS reason
    FROM patient_faults
)
FROM judged WHERE reason IS NOT NULL
