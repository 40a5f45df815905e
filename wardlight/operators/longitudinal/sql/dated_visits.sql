-- The encounters with a patient and a valid date.
FROM {dated_encounters} WHERE patient_id IS NOT NULL AND day IS NOT NULL
