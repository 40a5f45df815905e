WITH stored AS {stored_records},
winners AS (
    SELECT DISTINCT ON (table_name, record_id) * FROM {delivered_records} WHERE record_id IS NOT NULL
    ORDER BY received_at DESC, line_id DESC, entry_index DESC
)
SELECT table_name, record_id, patient_id, coalesce(postal_code, clinical_status, status) AS detail,
    outcome, line_id
FROM (
    SELECT *, 'kept' AS outcome FROM stored ANTI JOIN winners USING (table_name, record_id)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS outcome FROM winners SEMI JOIN stored USING (table_name, record_id)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS outcome FROM winners ANTI JOIN stored USING (table_name, record_id)
)
