WITH usual AS MATERIALIZED {quality_report},
new_patients AS MATERIALIZED {flatten_patients},
everyone AS MATERIALIZED (FROM patients UNION ALL FROM new_patients),
resources AS MATERIALIZED {delivered_records},
unusable AS (
    SELECT 'malformed_lines' AS subject, count(*) AS n_rows, count(*) FILTER (verdict = 'malformed') AS n_bad
    FROM {validate_bundle_lines} WHERE verdict != 'blank'
    UNION ALL SELECT 'resources_without_id', count(*), count(*) - count(record_id) FROM resources
    UNION ALL SELECT 'usable_resources', count(record_id), NULL FROM resources
),
incoming AS (
    WITH conditions AS MATERIALIZED {flatten_conditions},
    encounters AS MATERIALIZED {flatten_encounters},
    observations AS MATERIALIZED {flatten_observations}
    FROM (WITH patients AS (FROM new_patients) FROM {quality_report})
    WHERE section IN ('completeness', 'value_ranges')
    UNION ALL
    FROM (WITH patients AS (FROM everyone) FROM {quality_report})
    WHERE section = 'referential_integrity'
    UNION ALL BY NAME
    SELECT 'delivery' AS section, 'bundle_lines' AS table_name, *,
        (20000 * n_bad // greatest(n_rows, 1) + 1) // 2 / 100 AS pct,
        CASE WHEN n_bad IS NULL THEN if(n_rows > 0, 'PASS', 'FAIL') WHEN n_bad = 0 THEN 'PASS'
            WHEN 20 * n_bad < n_rows THEN 'WARN' ELSE 'FAIL' END AS status
    FROM unusable
)
SELECT incoming.* EXCLUDE (n_bad, detail), usual.pct AS stored_pct, usual.status AS stored_status,
    coalesce(usual.status, 'PASS') || incoming.status IN ('PASSWARN', 'PASSFAIL', 'WARNFAIL') AS worse,
    if(bool_or(worse AND incoming.status = 'FAIL') OVER (), 'hold', 'load') AS decision
FROM incoming LEFT JOIN usual
    ON incoming.section = usual.section AND incoming.table_name = usual.table_name
    AND incoming.subject IS NOT DISTINCT FROM usual.subject
