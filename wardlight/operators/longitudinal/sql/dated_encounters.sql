-- The encounters rows with `day`: their date if it is a real day written YYYY-MM-DD.
SELECT *,
    if(regexp_full_match(encounter_start, '\d{4}-\d\d-\d\d') AND encounter_start >= '0001',
        try_cast(encounter_start AS DATE), NULL) AS day
FROM encounters
