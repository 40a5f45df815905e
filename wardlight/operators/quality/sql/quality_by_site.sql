WITH delivered AS MATERIALIZED {delivered_records},
known AS (
    SELECT patient_id AS known_id FROM patients
    UNION SELECT patient_id FROM delivered WHERE table_name = 'patients'
)
SELECT source_site, table_name, count(*) AS n_rows,
    count(*) FILTER (patient_id IS NULL OR CASE table_name
        WHEN 'patients' THEN gender IS NULL OR birth_date IS NULL
        WHEN 'conditions' THEN snomed_code IS NULL OR onset_date IS NULL
        WHEN 'encounters' THEN encounter_class IS NULL OR encounter_start IS NULL
        ELSE loinc_code IS NULL OR value IS NULL OR effective_date IS NULL
    END) AS n_incomplete,
    count(patient_id) - count(known_id) AS n_orphans,
    CASE WHEN n_incomplete * 5 >= n_rows THEN 'FAIL' WHEN n_incomplete * 20 >= n_rows THEN 'WARN'
        ELSE 'PASS' END AS status
FROM delivered LEFT JOIN known ON known_id = patient_id
GROUP BY source_site, table_name
