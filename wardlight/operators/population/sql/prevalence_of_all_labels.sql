-- Condition prevalence without a limit.
SELECT condition_display, count(patient_id) AS patients_affected,
    floor(1000 * patients_affected / any_value(population) + 0.5) / 10 AS prevalence_pct
FROM (
    SELECT DISTINCT condition_display, patient_id, (SELECT nullif(count(*), 0) FROM patients) AS population
    FROM conditions
)
GROUP BY condition_display HAVING condition_display IS NOT NULL
