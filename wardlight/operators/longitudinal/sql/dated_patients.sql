-- The patients rows with `day`: their date if it is a real day written YYYY-MM-DD.
SELECT *,
    if(regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001',
        try_cast(birth_date AS DATE), NULL) AS day
FROM patients
