-- The patients with a diagnosis label that contains 'diabetes', ignoring ASCII case.
SELECT patient_id
FROM {database}.conditions
WHERE condition_display RLIKE '(?i)diabetes'
GROUP BY patient_id
