SELECT count(*) FILTER (status = 'FAIL') AS n_fail,
    count(*) FILTER (status = 'WARN') AS n_warn,
    count(*) FILTER (status = 'PASS') AS n_pass
FROM (
    SELECT status FROM {referential_integrity}
    UNION ALL SELECT status FROM {value_ranges}
    UNION ALL SELECT status FROM {duplicate_keys}
)
