SELECT table_name, unique_id, count(*) AS n_rows,
       count(DISTINCT (category, title, description, follower_count, tag_list,
                       is_image_or_video, image_src, downloaded, save_location)) AS n_contents,
       CASE WHEN unique_id IS NULL THEN 'null_key' WHEN n_contents = 1 THEN 'copies'
           ELSE 'conflict' END AS problem
FROM (
    SELECT 'source_posts' AS table_name, * FROM source_posts
    UNION ALL BY NAME
    SELECT 'post_events' AS table_name, * FROM post_events
    UNION ALL BY NAME
    SELECT 'appended_posts' AS table_name, * REPLACE (follower_count::VARCHAR AS follower_count)
    FROM appended_posts
)
GROUP BY table_name, unique_id
HAVING count(*) > 1 OR unique_id IS NULL
