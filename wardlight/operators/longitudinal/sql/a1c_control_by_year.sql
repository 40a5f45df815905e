WITH last_tests AS (
    SELECT DISTINCT ON (patient_id, year(day)) * FROM {a1c_tests} ORDER BY day DESC, value
)
SELECT years.year::INTEGER AS year, count(onset) AS n_cohort, count(value) AS n_tested,
    count(*) FILTER (value > 9) AS n_poor
FROM range(2015, 2025) AS years(year)
LEFT JOIN {diabetes_onsets} AS cohort ON year(onset) <= years.year
LEFT JOIN last_tests ON last_tests.patient_id = cohort.patient_id AND year(day) = years.year
GROUP BY ALL
