SELECT unique_id, category, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location, ts
FROM (
    SELECT * FROM clean_records WHERE origin = 'landing'
    UNION ALL BY NAME
    SELECT * FROM post_store
)
QUALIFY row_number() OVER (
    PARTITION BY unique_id ORDER BY ts DESC, object_key DESC NULLS LAST, pos DESC
) = 1
