SELECT year, encounter_class, gender, race,
    grouping(year, encounter_class, gender, race)::INTEGER AS rolled_up,
    count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients
FROM (SELECT *, left(encounter_start, 4) AS year FROM encounters)
LEFT JOIN {settled_patients} USING (patient_id)
GROUP BY CUBE (year, encounter_class, gender, race) HAVING count(*) > 0
