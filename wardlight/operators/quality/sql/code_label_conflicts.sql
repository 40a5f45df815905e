SELECT *, first(label) OVER (PARTITION BY table_name, code ORDER BY n_rows DESC, label) AS main_label
FROM (
    SELECT table_name, coalesce(snomed_code, loinc_code) AS code,
        coalesce(condition_display, lab_display) AS label, count(*) AS n_rows
    FROM {stored_records}
    WHERE code IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY table_name, code) > 1
