WITH inspected AS (
    SELECT line_id, payload, doc, (doc ->> '$.resourceType') = 'Bundle' AS is_bundle,
        json_extract(doc, '$.entry[*]') AS entries,
        list_filter(entries, lambda entry: (entry ->> '$.resource.resourceType')
            IN ('Patient', 'Condition', 'Encounter', 'Observation')) AS supported
    FROM {decoded_lines}
)
SELECT line_id,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN is_bundle IS NOT TRUE THEN 'not_bundle'
        WHEN len(entries) = 0 THEN 'empty'
        WHEN len(list_filter(supported, lambda entry: (entry ->> '$.resource.id') IS NULL)) > 0
            THEN 'missing_id'
        ELSE 'ok' END AS verdict,
    if(is_bundle, len(entries), NULL)::INTEGER AS n_entries,
    if(is_bundle, len(supported), NULL)::INTEGER AS n_supported
FROM inspected
