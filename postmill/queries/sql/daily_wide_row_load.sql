SELECT category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location,
       object_key, (ts - INTERVAL 8 HOUR)::DATE + 1 AS run_date
FROM wide_posts
