WITH nulls(table_name, column_name, null_count) AS (
    SELECT 'patients', 'patient_id', count(*) FROM patients WHERE patient_id IS NULL
    UNION ALL SELECT 'patients', 'gender', count(*) FROM patients WHERE gender IS NULL
    UNION ALL SELECT 'patients', 'birth_date', count(*) FROM patients WHERE birth_date IS NULL
    UNION ALL SELECT 'conditions', 'patient_id', count(*) FROM conditions WHERE patient_id IS NULL
    UNION ALL SELECT 'conditions', 'snomed_code', count(*) FROM conditions WHERE snomed_code IS NULL
    UNION ALL SELECT 'conditions', 'onset_date', count(*) FROM conditions WHERE onset_date IS NULL
    UNION ALL SELECT 'encounters', 'patient_id', count(*) FROM encounters WHERE patient_id IS NULL
    UNION ALL
    SELECT 'encounters', 'encounter_class', count(*) FROM encounters WHERE encounter_class IS NULL
    UNION ALL
    SELECT 'encounters', 'encounter_start', count(*) FROM encounters WHERE encounter_start IS NULL
    UNION ALL
    SELECT 'observations', 'patient_id', count(*) FROM observations WHERE patient_id IS NULL
    UNION ALL
    SELECT 'observations', 'loinc_code', count(*) FROM observations WHERE loinc_code IS NULL
    UNION ALL
    SELECT 'observations', 'value', count(*) FROM observations WHERE value IS NULL OR isnan(value)
    UNION ALL
    SELECT 'observations', 'effective_date', count(*) FROM observations WHERE effective_date IS NULL
)
SELECT table_name, column_name, null_count,
    floor(10000 * null_count / greatest(row_count, 1) + 0.5) / 100 AS null_pct,
    CASE WHEN null_pct >= 20 THEN 'FAIL' WHEN null_pct >= 5 THEN 'WARN' ELSE 'PASS' END AS status
FROM nulls JOIN {row_counts} USING (table_name)
