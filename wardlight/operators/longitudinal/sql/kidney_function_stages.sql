WITH entries AS (FROM lab_catalog WHERE lab_name = 'Creatinine' AND standard_unit = 'mg/dL'),
units AS (SELECT DISTINCT ON (1) lower(trim(unit)) AS spelling, low_limit, high_limit, factor FROM entries ORDER BY ALL),
daily AS (
    SELECT patient_id, day, avg(CASE WHEN value BETWEEN low_limit AND high_limit THEN value * factor
        WHEN lower(trim(unit)) = 'mg/dl' AND value BETWEEN 0.4 AND 5.0 THEN value END) AS level
    FROM {dated_observations} LEFT JOIN units ON spelling = lower(trim(unit))
    WHERE (loinc_code IN (SELECT loinc_code FROM entries) OR lower(trim(lab_display)) = 'creatinine')
        AND status IS DISTINCT FROM 'entered-in-error' AND day <= DATE '2024-12-31'
    GROUP BY ALL
    HAVING level IS NOT NULL
),
rates AS (
    SELECT patient_id, day, 142 * 0.9938 ^ (year(day) - year(born)) * CASE lower(gender)
        WHEN 'female' THEN 1.012 * pow(least(level / 0.7, 1), -0.241) / greatest(level / 0.7, 1) ^ 1.2
        WHEN 'male' THEN pow(least(level / 0.9, 1), -0.302) / greatest(level / 0.9, 1) ^ 1.2
    END AS rate
    FROM daily JOIN {settled_patients} USING (patient_id)
    WHERE year(day) - year(born) >= 18 AND rate IS NOT NULL
)
SELECT patient_id, max(day)::VARCHAR AS last_date, arg_max(rate, day) AS egfr,
    CASE WHEN egfr < 15 THEN 'G5' WHEN egfr < 30 THEN 'G4' WHEN egfr < 45 THEN 'G3b'
        WHEN egfr < 60 THEN 'G3a' WHEN egfr < 90 THEN 'G2' ELSE 'G1' END AS stage,
    (min(day) FILTER (best_from_then < 60))::VARCHAR AS low_since,
    coalesce(max(day) - low_since::DATE >= 90, false) AS chronic
FROM (
    SELECT *, max(rate) OVER (PARTITION BY patient_id ORDER BY day DESC) AS best_from_then
    FROM rates
)
GROUP BY patient_id
