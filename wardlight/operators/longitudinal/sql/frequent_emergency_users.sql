WITH days AS (SELECT DISTINCT patient_id, day FROM {dated_visits} WHERE encounter_class = 'emergency')
SELECT patient_id, (min(day) FILTER (visits >= 4))::VARCHAR AS flagged_on,
    max(visits)::INTEGER AS peak_visits, first(day ORDER BY visits DESC, day)::VARCHAR AS peak_date
FROM (
    SELECT today.patient_id, today.day, count(*) AS visits
    FROM days AS today JOIN days AS earlier
        ON today.patient_id = earlier.patient_id AND today.day - earlier.day BETWEEN 0 AND 364
    GROUP BY ALL
)
GROUP BY patient_id HAVING peak_visits >= 4
