WITH RECURSIVE held AS {patient_codes},
needed AS (SELECT greatest(3, count(DISTINCT patient_id) / 200) AS n FROM held),
grown(patient_id, items, n_patients) AS (
    SELECT patient_id, [code], count(*) OVER (PARTITION BY code) FROM held
    UNION ALL
    SELECT patient_id, list_append(items, code), count(*) OVER (PARTITION BY items, code)
    FROM grown JOIN held USING (patient_id)
    WHERE code > items[-1] AND n_patients >= (SELECT n FROM needed)
)
SELECT DISTINCT array_to_string(items, '+') AS codes, len(items)::INTEGER AS n_codes, n_patients
FROM grown WHERE len(items) > 1 AND n_patients >= (SELECT n FROM needed)
