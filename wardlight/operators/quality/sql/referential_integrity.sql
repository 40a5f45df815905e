WITH orphans AS (
    SELECT table_name, count(*) AS n
    FROM {stored_records} AS child
    WHERE NOT EXISTS (FROM patients WHERE patient_id IS NOT DISTINCT FROM child.patient_id)
    GROUP BY ALL
)
SELECT table_name, coalesce(n, 0) AS orphan_records,
    floor(10000 * orphan_records / greatest(row_count, 1) + 0.5) / 100 AS orphan_pct,
    CASE WHEN orphan_pct >= 1 THEN 'FAIL' WHEN orphan_pct > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM {row_counts} LEFT JOIN orphans USING (table_name)
WHERE table_name != 'patients'
