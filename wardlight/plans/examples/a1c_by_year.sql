-- Mean A1c per year; only results of registered patients count.
DROP VIEW IF EXISTS v_a1c_by_year;

CREATE VIEW v_a1c_by_year COMMENT 'One row per year; split by cohort' AS
SELECT
    left(effective_date, 4) AS year,
    is_diabetic,
    count(*) AS n_results,
    count(DISTINCT patient_id) AS n_patients,
    avg(a1c_value) AS mean_a1c
FROM v_a1c_trend
/* A semi join; repeated patient rows must not multiply results. */
LEFT SEMI JOIN patients USING (patient_id)
WHERE effective_date IS NOT NULL
GROUP BY ALL;

DESCRIBE v_a1c_by_year;
EXPLAIN SELECT max(mean_a1c) FROM v_a1c_by_year;
SELECT * FROM v_a1c_by_year; -- the report
