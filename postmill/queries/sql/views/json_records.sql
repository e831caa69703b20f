-- One row per record with its verdict. An array holds many records, except in a request.
SELECT * EXCLUDE (is_null, is_object),
       CASE
           WHEN is_null THEN 'null_value'
           WHEN is_object IS NOT TRUE THEN 'corrupt'
           ELSE concat_ws(
               ',',
               CASE WHEN category IS NULL THEN 'category' END,
               CASE WHEN post_index IS NULL THEN 'index' END,
               CASE WHEN unique_id IS NULL THEN 'unique_id' END,
               CASE WHEN title IS NULL THEN 'title' END,
               CASE WHEN description IS NULL THEN 'description' END,
               CASE WHEN follower_count IS NULL THEN 'follower_count' END,
               CASE WHEN tag_list IS NULL THEN 'tag_list' END,
               CASE WHEN is_image_or_video IS NULL THEN 'is_image_or_video' END,
               CASE WHEN image_src IS NULL THEN 'image_src' END,
               CASE WHEN downloaded IS NULL THEN 'downloaded' END,
               CASE WHEN save_location IS NULL THEN 'save_location' END
           )
       END AS errors
FROM (
    SELECT * EXCLUDE (record),
           json_type(record) = 'OBJECT' AS is_object,
           CASE WHEN json_type(record, 'category') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'category' END AS category,
           CASE WHEN regexp_full_match(record ->> 'index', '-?[0-9]+')
               THEN try_cast(record ->> 'index' AS BIGINT) END AS post_index,
           CASE WHEN json_type(record, 'unique_id') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'unique_id' END AS unique_id,
           CASE WHEN json_type(record, 'title') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'title' END AS title,
           CASE WHEN json_type(record, 'description') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'description' END AS description,
           CASE WHEN json_type(record, 'follower_count') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'follower_count' END AS follower_count,
           CASE WHEN json_type(record, 'tag_list') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'tag_list' END AS tag_list,
           CASE WHEN json_type(record, 'is_image_or_video') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'is_image_or_video' END AS is_image_or_video,
           CASE WHEN json_type(record, 'image_src') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'image_src' END AS image_src,
           CASE WHEN regexp_full_match(record ->> 'downloaded', '-?[0-9]+')
               THEN try_cast(record ->> 'downloaded' AS INTEGER) END AS downloaded,
           CASE WHEN json_type(record, 'save_location') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
               THEN record ->> 'save_location' END AS save_location
    FROM (
        SELECT * EXCLUDE (doc, items),
               unnest(items) AS record,
               unnest(range(len(items)))::INTEGER AS pos
        FROM (
            SELECT *,
                   CASE WHEN origin <> 'request' AND json_type(doc) = 'ARRAY'
                       THEN json_extract(doc, '$[*]') ELSE [doc] END AS items
            FROM json_values
        )
    )
)
