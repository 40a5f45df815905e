-- Every A1c result with its cohort flag. The hint gives the cohort a shuffle of its own, without
-- which adaptive execution could not split the rows of a hot patient.
SELECT
    patient_id,
    effective_date,
    nanvl(value, NULL) AS a1c_value,
    coalesce(member, 0) AS is_diabetic
FROM {database}.observations
LEFT JOIN (
    SELECT /*+ REBALANCE */ patient_id, 1 AS member FROM {database}.v_diabetes_cohort
) USING (patient_id)
WHERE loinc_code = '4548-4'
ORDER BY patient_id, effective_date, a1c_value
