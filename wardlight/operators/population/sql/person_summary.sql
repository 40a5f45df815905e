SELECT master_id,
    count(DISTINCT record_id) FILTER (table_name = 'patients') AS n_patient_ids,
    count(DISTINCT record_id) FILTER (table_name = 'conditions') AS condition_count,
    count(DISTINCT record_id) FILTER (table_name = 'encounters') AS encounter_count,
    count(DISTINCT record_id) FILTER (table_name = 'observations') AS lab_count
FROM {stored_records} JOIN {patient_identity_clusters} USING (patient_id)
GROUP BY master_id HAVING n_patient_ids > 0
