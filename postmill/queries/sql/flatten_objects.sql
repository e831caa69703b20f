WITH RECURSIVE nodes AS (
    SELECT object_key, NULL::VARCHAR AS field_path, doc AS node
    FROM json_values
    WHERE origin = 'landing' AND json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT object_key, concat_ws('.', field_path, unnest(json_keys(node))),
           unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
), leaves AS (
    SELECT *,
           CASE coalesce(json_type(node), 'NULL')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
               WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' ELSE 'number'
           END AS kind
    FROM nodes
)
SELECT object_key, field_path, kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN (node ->> '$')::DOUBLE END AS number_value,
       CASE WHEN kind = 'array' THEN json_array_length(node)::INTEGER END AS n_items
FROM leaves
WHERE kind <> 'object'
