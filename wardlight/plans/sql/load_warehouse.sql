WITH objects(object_name, object_type, row_count, patient_count) AS (
    SELECT 'patients', 'table', count(*), count(DISTINCT patient_id) FROM patients
    UNION ALL SELECT 'conditions', 'table', count(*), count(DISTINCT patient_id) FROM conditions
    UNION ALL SELECT 'encounters', 'table', count(*), count(DISTINCT patient_id) FROM encounters
    UNION ALL SELECT 'observations', 'table', count(*), count(DISTINCT patient_id) FROM observations
    UNION ALL
    SELECT 'v_patient_summary', 'view', count(*), count(DISTINCT patient_id) FROM {patient_summary}
    UNION ALL
    SELECT 'v_diabetes_cohort', 'view', count(*), count(DISTINCT patient_id) FROM {diabetes_cohort}
    UNION ALL SELECT 'v_a1c_trend', 'view', count(*), count(DISTINCT patient_id) FROM {a1c_trend}
)
FROM objects
