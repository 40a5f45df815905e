-- Observation resources as flat rows, with where each came from.
SELECT
    resource_id AS observation_id,
    subject_id AS patient_id,
    string_split(resource ->> '$.encounter.reference', '/')[-1] AS encounter_id,
    resource ->> '$.code.coding[0].code' AS loinc_code,
    resource ->> '$.code.coding[0].display' AS lab_display,
    CASE WHEN json_type(resource, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (resource ->> '$.valueQuantity.value')::DOUBLE
    END AS value,
    resource ->> '$.valueQuantity.unit' AS unit,
    nullif(left(resource ->> '$.effectiveDateTime', 10), '') AS effective_date,
    resource ->> '$.status' AS status,
    line_id, source_site, received_at, entry_index
FROM {bundle_entries}
WHERE resource_type = 'Observation'
