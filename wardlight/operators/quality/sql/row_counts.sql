SELECT name AS table_name, count(table_name) AS row_count
FROM (VALUES ('patients'), ('conditions'), ('encounters'), ('observations')) AS declared(name)
LEFT JOIN {stored_records} ON table_name = name
GROUP BY name
