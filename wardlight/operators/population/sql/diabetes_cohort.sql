SELECT patient_id FROM conditions
WHERE contains(translate(condition_display, 'DIABETS', 'diabets'), 'diabetes')
GROUP BY ALL
