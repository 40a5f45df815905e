-- The stored rows of all four tables in one wide table.
SELECT 'patients' AS table_name, patient_id AS record_id, * FROM patients
UNION ALL BY NAME SELECT 'conditions' AS table_name, condition_id AS record_id, * FROM conditions
UNION ALL BY NAME SELECT 'encounters' AS table_name, encounter_id AS record_id, * FROM encounters
UNION ALL BY NAME SELECT 'observations' AS table_name, observation_id AS record_id, * FROM observations
