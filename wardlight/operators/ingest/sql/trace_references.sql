SELECT line_id, entry_index, field,
    resource ->> ('$.' || field) AS written, string_split(written, '/')[-1] AS target_id
FROM (SELECT *, unnest(['subject.reference', 'encounter.reference']) AS field FROM {bundle_entries})
WHERE written IS NOT NULL
