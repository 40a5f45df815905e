-- The conditions rows with `day`: their date if it is a real day written YYYY-MM-DD.
SELECT *,
    if(regexp_full_match(onset_date, '\d{4}-\d\d-\d\d') AND onset_date >= '0001',
        try_cast(onset_date AS DATE), NULL) AS day
FROM conditions
