WITH records AS (
    SELECT table_name, record_id, patient_id, bool_and(delivered) AS is_new
    FROM (
        SELECT table_name, record_id, patient_id, false AS delivered FROM {stored_records}
        UNION ALL SELECT table_name, record_id, patient_id, true FROM {delivered_records}
    )
    WHERE record_id IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id,
    count(*) FILTER (table_name = 'conditions') AS condition_count,
    count(*) FILTER (table_name = 'encounters') AS encounter_count,
    count(*) FILTER (table_name = 'observations') AS lab_count,
    CASE WHEN bool_or(is_new AND table_name = 'patients') THEN 'new'
        WHEN bool_or(is_new) THEN 'changed' ELSE 'same' END AS outcome
FROM records
GROUP BY patient_id HAVING bool_or(table_name = 'patients')
