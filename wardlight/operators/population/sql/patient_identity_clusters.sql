WITH RECURSIVE edges(a, b) AS (
    SELECT patient_id, other_patient_id FROM patient_links
    UNION SELECT other_patient_id, patient_id FROM patient_links
),
reach(patient_id, member) AS (
    SELECT a, a FROM (SELECT a FROM edges UNION SELECT patient_id FROM patients) WHERE a IS NOT NULL
    UNION
    SELECT patient_id, b FROM reach JOIN edges ON a = member WHERE b IS NOT NULL
)
SELECT patient_id, min(member) AS master_id, count(*) AS cluster_size FROM reach GROUP BY ALL
