WITH sent AS (
    SELECT DISTINCT message_id, source_site, loinc_code, unit, value FROM lab_feed WHERE NOT isnan(value)
),
pooled AS (
    SELECT source_site, loinc_code, unit, value, 1 AS from_feed FROM sent
    UNION ALL
    SELECT source_site, loinc_code, unit, value, 0
    FROM observations JOIN (SELECT DISTINCT source_site, loinc_code, unit FROM sent) USING (loinc_code, unit)
    WHERE NOT isnan(value)
),
curves AS (
    SELECT source_site, loinc_code, unit,
        sum(from_feed) OVER whole AS a, sum(1 - from_feed) OVER whole AS b,
        sum(from_feed) OVER upto AS a_upto, sum(1 - from_feed) OVER upto AS b_upto
    FROM pooled
    WINDOW whole AS (PARTITION BY source_site, loinc_code, unit),
        upto AS (PARTITION BY source_site, loinc_code, unit ORDER BY value)
)
SELECT source_site, loinc_code, unit, a::BIGINT AS n_feed, b::BIGINT AS n_stored,
    max(abs(a_upto / a - b_upto / b)) AS distance
FROM curves WHERE b > 0
GROUP BY ALL
