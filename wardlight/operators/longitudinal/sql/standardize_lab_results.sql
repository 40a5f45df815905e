SELECT observation_id, patient_id, loinc_code, value * factor AS standard_value,
    if(value IS NULL, NULL, standard_unit) AS standard_unit,
    CASE WHEN value IS NULL THEN 'no_value'
        WHEN NOT coalesce(loinc_code IN (SELECT loinc_code FROM lab_catalog), false) THEN 'unknown_lab'
        WHEN factor IS NULL THEN 'unknown_unit'
        WHEN value < low_limit THEN 'low' WHEN value > high_limit THEN 'high' ELSE 'ok' END AS flag
FROM {flagged_observations} LEFT JOIN lab_catalog USING (loinc_code, unit)
