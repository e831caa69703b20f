SELECT msg_partition, msg_offset, pos,
       unique_id, category, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location, ts
FROM clean_records
WHERE origin = 'topic'
