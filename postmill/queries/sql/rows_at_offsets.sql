SELECT row_number() OVER (ORDER BY post_index) - 1 AS row_offset,
       category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM source_posts
QUALIFY row_offset % 100 = 37
