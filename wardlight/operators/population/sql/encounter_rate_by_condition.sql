SELECT condition_display, floor(100 * sum(visits) / count(*) + 0.5) / 100 AS avg_encounters_per_patient
FROM (
    SELECT condition_display,
        (SELECT count(*) FROM encounters WHERE patient_id = conditions.patient_id) AS visits
    FROM conditions
)
WHERE visits > 0
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 8
