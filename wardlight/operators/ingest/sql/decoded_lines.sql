-- Every bundle line, with its JSON if the payload is one valid object.
SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
FROM bundle_lines
