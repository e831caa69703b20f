SELECT unique_id, category, title, description,
       try_cast(follower_count AS INTEGER) AS follower_count,
       tag_list, is_image_or_video, image_src, downloaded, save_location
FROM clean_records
WHERE origin = 'topic'
UNION ALL BY NAME
SELECT * FROM appended_posts
