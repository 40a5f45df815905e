WITH acute AS (
    SELECT DISTINCT patient_id, day, encounter_class FROM {dated_visits}
    WHERE encounter_class IN ('emergency', 'inpatient')
)
SELECT year(day)::INTEGER AS year, encounter_class, count(*) AS n_visits,
    count(*) FILTER (returned) AS n_returns, 100 * n_returns / n_visits AS return_pct
FROM (
    SELECT *, EXISTS (
        FROM acute AS later
        WHERE later.patient_id = acute.patient_id AND later.day - acute.day BETWEEN 1 AND 30
    ) AS returned
    FROM acute
)
GROUP BY 1, 2
