-- Condition resources as flat rows, with where each came from.
SELECT
    resource_id AS condition_id,
    subject_id AS patient_id,
    resource ->> '$.code.coding[0].code' AS snomed_code,
    resource ->> '$.code.coding[0].display' AS condition_display,
    nullif(left(resource ->> '$.onsetDateTime', 10), '') AS onset_date,
    resource ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
    line_id, source_site, received_at, entry_index
FROM {bundle_entries}
WHERE resource_type = 'Condition'
