-- The earliest valid onset of each patient's diabetes diagnoses.
SELECT patient_id, min(day) AS onset FROM {dated_conditions}
WHERE contains(translate(condition_display, 'DIABETS', 'diabets'), 'diabetes')
    AND patient_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
