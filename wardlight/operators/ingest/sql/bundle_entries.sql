-- One row per element of a line's entry array.
SELECT
    line_id, source_site, received_at, (position - 1)::INTEGER AS entry_index,
    entry -> '$.resource' AS resource,
    entry ->> '$.resource.resourceType' AS resource_type,
    entry ->> '$.resource.id' AS resource_id,
    string_split(entry ->> '$.resource.subject.reference', '/')[-1] AS subject_id
FROM (
    SELECT line_id, source_site, received_at,
        unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (SELECT * EXCLUDE (payload, doc), json_extract(doc, '$.entry[*]') AS entries FROM {decoded_lines})
)
