SELECT category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, ts,
       (list_count([category, unique_id, title, description, follower_count, tag_list,
                    is_image_or_video, image_src, downloaded::VARCHAR, save_location])
           - n_in_latest)::INTEGER AS n_inherited
FROM (
    SELECT post_index, max(ts) AS ts,
           any_value(category ORDER BY ts DESC, event_id DESC) AS category,
           any_value(unique_id ORDER BY ts DESC, event_id DESC) AS unique_id,
           any_value(title ORDER BY ts DESC, event_id DESC) AS title,
           any_value(description ORDER BY ts DESC, event_id DESC) AS description,
           any_value(follower_count ORDER BY ts DESC, event_id DESC) AS follower_count,
           any_value(tag_list ORDER BY ts DESC, event_id DESC) AS tag_list,
           any_value(is_image_or_video ORDER BY ts DESC, event_id DESC) AS is_image_or_video,
           any_value(image_src ORDER BY ts DESC, event_id DESC) AS image_src,
           any_value(downloaded ORDER BY ts DESC, event_id DESC) AS downloaded,
           any_value(save_location ORDER BY ts DESC, event_id DESC) AS save_location,
           first(list_count([category, unique_id, title, description, follower_count, tag_list,
                             is_image_or_video, image_src, downloaded::VARCHAR, save_location])
                 ORDER BY ts DESC, event_id DESC) AS n_in_latest
    FROM post_events
    WHERE post_index IS NOT NULL
    GROUP BY post_index
)
