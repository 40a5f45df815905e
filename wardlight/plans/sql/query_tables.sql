-- The result of the default query.
FROM {patient_summary} SEMI JOIN {diabetes_cohort} USING (patient_id)
