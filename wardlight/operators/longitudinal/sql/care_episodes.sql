SELECT patient_id, episode_no, min(day)::VARCHAR AS first_date, max(day)::VARCHAR AS last_date,
    count(DISTINCT encounter_id) AS n_encounters,
    count(*) FILTER (encounter_class = 'inpatient') > 0 AS has_admission
FROM (
    SELECT *, (sum(if(gap <= 30, 0, 1)) OVER (PARTITION BY patient_id ORDER BY day))::INTEGER AS episode_no
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS gap FROM {dated_visits})
)
GROUP BY patient_id, episode_no
