SELECT msg_partition, msg_offset, pos,
       category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM json_records
WHERE origin = 'topic' AND errors NOT IN ('null_value', 'corrupt')
