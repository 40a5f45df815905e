-- Encounter resources as flat rows, with where each came from.
SELECT
    resource_id AS encounter_id,
    subject_id AS patient_id,
    resource ->> '$.class.code' AS encounter_class,
    nullif(left(resource ->> '$.period.start', 10), '') AS encounter_start,
    resource ->> '$.status' AS status,
    line_id, source_site, received_at, entry_index
FROM {bundle_entries}
WHERE resource_type = 'Encounter'
