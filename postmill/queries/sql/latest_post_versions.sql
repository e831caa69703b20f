SELECT category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location,
       event_id, ts, count(*) OVER (PARTITION BY unique_id) AS n_versions
FROM clean_events
WHERE unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ts DESC, event_id DESC) = 1
