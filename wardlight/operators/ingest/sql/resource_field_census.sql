SELECT
    resource_type,
    field.key AS field_name,
    CASE coalesce(json_type(field.value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS n_resources,
    min(received_at) AS first_seen
FROM (
    SELECT resource_type, received_at,
        unnest(map_entries(try_cast(resource AS MAP(VARCHAR, JSON)))) AS field
    FROM {bundle_entries}
    WHERE json_type(resource) = 'OBJECT'
)
GROUP BY ALL
