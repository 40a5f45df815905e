-- The distinct diagnosis codes of each patient.
SELECT DISTINCT patient_id, snomed_code AS code
FROM conditions WHERE patient_id IS NOT NULL AND snomed_code IS NOT NULL
