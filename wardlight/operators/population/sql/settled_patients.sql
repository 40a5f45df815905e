-- One row per patient id with its least demographics and earliest valid birth date.
SELECT patient_id, min(gender) AS gender, min(race) AS race, min(postal_code) AS postal_code,
    min(day) AS born
FROM {dated_patients} WHERE patient_id IS NOT NULL
GROUP BY ALL
