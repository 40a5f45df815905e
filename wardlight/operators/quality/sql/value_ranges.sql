SELECT lab, low || '–' || high AS expected_range, count(*) AS n_checked,
    count(*) FILTER (NOT isnan(value) AND value NOT BETWEEN low::DOUBLE AND high::DOUBLE) AS out_of_range,
    floor(10000 * out_of_range / n_checked + 0.5) / 100 AS oor_pct,
    CASE WHEN oor_pct >= 2 THEN 'FAIL' WHEN oor_pct > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM (
    -- The core labs and their plausible bounds.
    VALUES ('Hemoglobin A1c', '4.0', '14.0'), ('Glucose', '60', '400'), ('Creatinine', '0.4', '5.0'),
        ('Hemoglobin', '7.0', '18.0'), ('BUN', '5', '80')
) AS rules(lab, low, high)
JOIN observations ON contains(lower(lab_display), lower(lab))
GROUP BY lab, low, high
