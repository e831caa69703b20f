SELECT feed,
       category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, ts
FROM (
    SELECT 'source_posts' AS feed, * FROM source_posts
    UNION ALL BY NAME
    SELECT 'post_events' AS feed, * FROM post_events
    UNION ALL BY NAME
    SELECT 'post_store' AS feed, * REPLACE (follower_count::VARCHAR AS follower_count)
    FROM post_store
    UNION ALL BY NAME
    SELECT 'appended_posts' AS feed, * REPLACE (follower_count::VARCHAR AS follower_count)
    FROM appended_posts
)
