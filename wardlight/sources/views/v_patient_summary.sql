-- One row per patient id. Each child table is counted before it is joined, so rows never multiply.
SELECT
    patient_id,
    details.*,
    coalesce(diagnoses.n, 0) AS condition_count,
    coalesce(visits.n, 0) AS encounter_count,
    coalesce(results.n, 0) AS lab_count
FROM (
    SELECT patient_id, min(struct(gender, birth_date, race, postal_code)) AS details
    FROM {database}.patients
    GROUP BY patient_id
)
LEFT JOIN (
    SELECT patient_id, count(DISTINCT condition_id) AS n FROM {database}.conditions GROUP BY ALL
) AS diagnoses USING (patient_id)
LEFT JOIN (
    SELECT patient_id, count(DISTINCT encounter_id) AS n FROM {database}.encounters GROUP BY ALL
) AS visits USING (patient_id)
LEFT JOIN (
    SELECT patient_id, count(DISTINCT observation_id) AS n FROM {database}.observations GROUP BY ALL
) AS results USING (patient_id)
