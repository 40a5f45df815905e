WITH changes AS (
    SELECT *, to_json([gender, birth_date, race, postal_code]) AS details
    FROM {delivered_patients} WHERE patient_id IS NOT NULL
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY patient_id ORDER BY received_at, line_id, entry_index)
)
SELECT patient_id, (row_number() OVER versions)::INTEGER AS version, gender, birth_date, race,
    postal_code, received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY patient_id ORDER BY received_at, line_id, entry_index)
