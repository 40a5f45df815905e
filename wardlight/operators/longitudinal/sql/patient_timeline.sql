WITH events(patient_id, day, turn, kind, record_id, code) AS (
    SELECT patient_id, day, 1, 'encounter', encounter_id, encounter_class FROM {dated_encounters}
    UNION SELECT patient_id, day, 2, 'condition', condition_id, snomed_code FROM {dated_conditions}
    UNION SELECT patient_id, day, 3, 'observation', observation_id, loinc_code FROM {dated_observations}
)
SELECT patient_id, row_number() OVER history AS event_no, day::VARCHAR AS event_date, kind, record_id,
    code, (day - lag(day) OVER history)::INTEGER AS days_since_previous
FROM events WHERE patient_id IS NOT NULL AND day IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY day, turn, record_id NULLS FIRST, code NULLS FIRST)
