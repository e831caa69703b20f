SELECT table_name, unique_id,
       count(*) FILTER (NOT is_deleted) AS n_kept, count(*) FILTER (is_deleted) AS n_archived
FROM (
    SELECT *,
           unique_id IS NOT NULL
               AND (SELECT count(unique_id) > 0 FROM source_posts)
               AND NOT EXISTS (SELECT 1 FROM source_posts s WHERE s.unique_id = t.unique_id)
               AS is_deleted
    FROM (
        SELECT 'post_store' AS table_name, unique_id FROM post_store
        UNION ALL
        SELECT 'appended_posts', unique_id FROM appended_posts
    ) t
)
GROUP BY ALL
