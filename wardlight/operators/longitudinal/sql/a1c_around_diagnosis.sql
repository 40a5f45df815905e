SELECT patient_id, onset::VARCHAR AS index_date,
    count(*) FILTER (day BETWEEN onset - 365 AND onset) AS n_before,
    avg(value) FILTER (day BETWEEN onset - 365 AND onset) AS mean_before,
    count(*) FILTER (day BETWEEN onset + 1 AND onset + 365) AS n_after,
    avg(value) FILTER (day BETWEEN onset + 1 AND onset + 365) AS mean_after
FROM {diabetes_onsets} LEFT JOIN {a1c_tests} USING (patient_id)
GROUP BY ALL
