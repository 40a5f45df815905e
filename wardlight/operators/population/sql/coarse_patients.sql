-- The patients of the research extract, still under their real ids.
SELECT patient_id, gender,
    if(born IS NULL, NULL, greatest(year(born), 1934)) AS birth_year,
    if(count(*) OVER (PARTITION BY left(postal_code, 3)) >= 11, left(postal_code, 3), NULL) AS area,
    (SELECT count(*) FROM conditions WHERE patient_id = person.patient_id) AS n_conditions,
    (SELECT count(*) FROM encounters WHERE patient_id = person.patient_id) AS n_encounters,
    (SELECT count(*) FROM observations WHERE patient_id = person.patient_id) AS n_observations
FROM {settled_patients} AS person
