SELECT event_id, ts,
       category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location
FROM clean_deliveries
