SELECT section, table_name, subject, coalesce(n_checked, row_count) AS n_rows, n_bad, pct, status, detail
FROM (
    SELECT 'row_counts' AS section, table_name FROM {row_counts}
    UNION ALL BY NAME
    SELECT 'completeness' AS section, table_name, column_name AS subject, null_count AS n_bad,
        null_pct AS pct, status
    FROM {completeness}
    UNION ALL BY NAME
    SELECT 'referential_integrity' AS section, table_name, orphan_records AS n_bad, orphan_pct AS pct, status
    FROM {referential_integrity}
    UNION ALL BY NAME
    SELECT 'value_ranges' AS section, 'observations' AS table_name, lab AS subject, n_checked,
        out_of_range AS n_bad, oor_pct AS pct, status, expected_range AS detail
    FROM {value_ranges}
    UNION ALL BY NAME
    SELECT 'duplicate_keys' AS section, table_name, duplicate_ids AS n_bad, status FROM {duplicate_keys}
) JOIN {row_counts} USING (table_name)
