SELECT row_key, 'Incoming_Data' AS family, qualifier, cell_value
FROM (
    SELECT post_index AS row_key, category, unique_id, title, description,
           follower_count::VARCHAR AS follower_count, tag_list, is_image_or_video, image_src,
           downloaded::VARCHAR AS downloaded, save_location
    FROM wide_posts
) UNPIVOT (cell_value FOR qualifier IN (COLUMNS(* EXCLUDE (row_key))))
