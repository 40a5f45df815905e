WITH text_columns AS (
    SELECT 'patients' AS table_name, column_name FROM (DESCRIBE patients)
    UNION ALL SELECT 'conditions', column_name FROM (DESCRIBE conditions)
    UNION ALL SELECT 'encounters', column_name FROM (DESCRIBE encounters)
    UNION ALL SELECT 'observations', column_name FROM (DESCRIBE observations) WHERE column_name != 'value'
),
frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (
        UNPIVOT (SELECT * EXCLUDE (record_id, value) FROM {stored_records})
        ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
    )
    GROUP BY ALL
)
SELECT table_name, column_name, row_count AS n_rows,
    (row_count - coalesce(sum(n), 0))::BIGINT AS n_missing, count(cell) AS n_distinct,
    first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count,
    max(length(cell))::INTEGER AS max_length, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM text_columns JOIN {row_counts} USING (table_name)
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
UNION ALL
SELECT 'observations', 'value', count(*), count(*) - count(x), count(DISTINCT x),
    NULL, NULL, NULL, min(x), max(x)
FROM (SELECT if(isnan(value), NULL, value) AS x FROM observations)
