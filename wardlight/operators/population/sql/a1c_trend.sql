SELECT patient_id, effective_date, value AS a1c_value, is_diabetic
FROM {flagged_observations} WHERE loinc_code = '4548-4'
