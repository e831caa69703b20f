WITH members AS (
    SELECT ts, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM json_values
    WHERE origin = 'request' AND json_type(doc) = 'OBJECT'
), typed AS (
    SELECT *,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
               WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind)
               ELSE 'number' END AS json_type
    FROM members
)
SELECT field_name, json_type,
       CASE
           WHEN field_name IN ('index', 'downloaded')
               THEN if(json_type = 'number', 'declared', 'other_type')
           WHEN field_name IN ('category', 'unique_id', 'title', 'description', 'follower_count',
                               'tag_list', 'is_image_or_video', 'image_src', 'save_location')
               THEN if(json_type = 'string', 'declared', 'other_type')
           ELSE 'extra'
       END AS status,
       count(*) AS n_requests, min(ts) AS first_seen, max(ts) AS last_seen
FROM typed
GROUP BY field_name, json_type
