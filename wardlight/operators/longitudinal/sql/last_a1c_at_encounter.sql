SELECT encounter_id, visit.patient_id, encounter_start, test.day::VARCHAR AS a1c_date, a1c_value,
    (visit.day - test.day)::INTEGER AS days_since
FROM {dated_encounters} AS visit
ASOF LEFT JOIN (SELECT patient_id, day, max(value) AS a1c_value FROM {a1c_tests} GROUP BY ALL) AS test
    ON visit.patient_id = test.patient_id AND visit.day >= test.day
