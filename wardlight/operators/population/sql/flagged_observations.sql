-- The observations rows with NaN as null and with their patient's cohort flag.
SELECT * REPLACE (if(isnan(value), NULL, value) AS value),
    coalesce(patient_id IN {diabetes_cohort}, false)::INTEGER AS is_diabetic
FROM observations
