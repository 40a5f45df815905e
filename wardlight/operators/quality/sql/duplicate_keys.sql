WITH distinct_keys AS (
    SELECT table_name, count(*) AS n
    FROM (SELECT DISTINCT table_name, record_id FROM {stored_records})
    GROUP BY ALL
)
SELECT table_name, row_count - coalesce(n, 0) AS duplicate_ids,
    if(duplicate_ids > 0, 'FAIL', 'PASS') AS status
FROM {row_counts} LEFT JOIN distinct_keys USING (table_name)
