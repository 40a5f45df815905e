-- Patient resources as flat rows, with where each came from.
SELECT
    resource_id AS patient_id,
    resource ->> '$.gender' AS gender,
    resource ->> '$.birthDate' AS birth_date,
    list_filter(
        json_extract(resource, '$.extension[*]'), lambda item: contains(item ->> '$.url', 'race')
    )[1] ->> '$.valueString' AS race,
    resource ->> '$.address[0].postalCode' AS postal_code,
    line_id, source_site, received_at, entry_index
FROM {bundle_entries}
WHERE resource_type = 'Patient'
