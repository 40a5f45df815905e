WITH RECURSIVE covers(concept, code) AS (
    SELECT snomed_code, snomed_code
    FROM (
        SELECT snomed_code FROM conditions
        UNION SELECT snomed_code FROM condition_concepts
        UNION SELECT parent_code FROM condition_concepts
    )
    WHERE snomed_code IS NOT NULL
    UNION
    SELECT concept, snomed_code FROM covers JOIN condition_concepts ON parent_code = code
)
SELECT concept AS snomed_code, count(DISTINCT code) AS n_codes,
    count(DISTINCT patient_id) FILTER (code = concept) AS direct_patients,
    count(DISTINCT patient_id) AS total_patients
FROM covers LEFT JOIN conditions ON conditions.snomed_code = code
GROUP BY concept
