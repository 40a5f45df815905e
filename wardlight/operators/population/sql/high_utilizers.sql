SELECT patient_id, n_encounters, gender, race
FROM patients JOIN (
    SELECT patient_id, count(*) AS n_encounters FROM encounters GROUP BY patient_id
    QUALIFY count(*) >= quantile_cont(count(*), 0.9) OVER ()
) USING (patient_id)
ORDER BY n_encounters DESC, patient_id, gender NULLS FIRST, race NULLS FIRST LIMIT 20
