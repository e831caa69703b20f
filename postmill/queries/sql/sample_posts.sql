SELECT category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM source_posts
WHERE left(md5(post_index || '-100'), 2) < '1a'
