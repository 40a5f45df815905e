-- The plausible A1c results with a patient and a valid date.
SELECT patient_id, day, value FROM {dated_observations}
WHERE loinc_code = '4548-4' AND value BETWEEN 4 AND 14 AND patient_id IS NOT NULL AND day IS NOT NULL
