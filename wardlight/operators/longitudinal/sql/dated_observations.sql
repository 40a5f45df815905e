-- The observations rows with `day`: their date if it is a real day written YYYY-MM-DD.
SELECT *,
    if(regexp_full_match(effective_date, '\d{4}-\d\d-\d\d') AND effective_date >= '0001',
        try_cast(effective_date AS DATE), NULL) AS day
FROM observations
