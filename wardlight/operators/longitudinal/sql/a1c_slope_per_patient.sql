SELECT * REPLACE (if(abs(slope_per_year) < 1e-9, 0, slope_per_year) AS slope_per_year)
FROM (
    SELECT patient_id, count(*) AS n_days,
        min(day)::VARCHAR AS first_date, max(day)::VARCHAR AS last_date,
        arg_min(level, day) AS first_a1c, arg_max(level, day) AS last_a1c,
        regr_slope(level, day - DATE '2000-01-01') * 365.25 AS slope_per_year
    FROM (SELECT patient_id, day, avg(value) AS level FROM {a1c_tests} GROUP BY ALL)
    GROUP BY patient_id HAVING n_days >= 2
)
