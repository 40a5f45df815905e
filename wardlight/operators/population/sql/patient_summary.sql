WITH chosen AS (
    SELECT DISTINCT ON (patient_id) * FROM patients ORDER BY ALL NULLS FIRST
),
owned AS (
    SELECT DISTINCT table_name, record_id, patient_id FROM {stored_records} WHERE record_id IS NOT NULL
)
SELECT chosen.*,
    count(*) FILTER (table_name = 'conditions') AS condition_count,
    count(*) FILTER (table_name = 'encounters') AS encounter_count,
    count(*) FILTER (table_name = 'observations') AS lab_count
FROM chosen LEFT JOIN owned USING (patient_id)
GROUP BY ALL
