SELECT store, count(*) AS n_rows, column_name,
       count(*) FILTER (content IS NULL) AS n_null, count(*) FILTER (content = '') AS n_empty,
       sum(strlen(content))::BIGINT AS n_bytes, max(strlen(content)) AS max_bytes
FROM (
    SELECT 'post_store' AS store, COLUMNS(* EXCLUDE (is_video, ts))::VARCHAR FROM post_store
    UNION ALL BY NAME
    SELECT 'appended_posts' AS store, COLUMNS(*)::VARCHAR FROM appended_posts
) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (store))))
GROUP BY store, column_name
