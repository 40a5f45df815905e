SELECT line_id, entry_index, field,
    resource ->> ('$.' || field) AS written, nullif(left(written, 10), '') AS day
FROM (
    SELECT *, unnest(['onsetDateTime', 'period.start', 'effectiveDateTime']) AS field
    FROM {bundle_entries}
)
WHERE written IS NOT NULL
