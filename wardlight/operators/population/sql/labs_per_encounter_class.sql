SELECT encounter_class, count(DISTINCT encounter_id) AS encounters,
    count(DISTINCT observation_id) AS labs_ordered,
    floor(10 * labs_ordered / nullif(count(DISTINCT encounter_id), 0) + 0.5) / 10 AS labs_per_encounter
FROM encounters LEFT JOIN observations USING (encounter_id)
GROUP BY encounter_class
