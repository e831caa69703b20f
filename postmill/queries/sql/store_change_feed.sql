SELECT unique_id, event_id, stored_ts,
       CASE WHEN stored_ts IS NULL THEN 'insert' WHEN stored_ts > ts THEN 'stale'
           WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
       CASE WHEN change_type = 'update' THEN differing ELSE '' END AS changed_fields
FROM (
    SELECT unique_id, event_id, e.ts, s.ts AS stored_ts, concat_ws(
        ',',
        if(e.category IS DISTINCT FROM s.category, 'category', NULL),
        if(e.title IS DISTINCT FROM s.title, 'title', NULL),
        if(e.description IS DISTINCT FROM s.description, 'description', NULL),
        if(e.follower_count IS DISTINCT FROM s.follower_count, 'follower_count', NULL),
        if(e.tag_list IS DISTINCT FROM s.tag_list, 'tag_list', NULL),
        if(e.is_image_or_video IS DISTINCT FROM s.is_image_or_video, 'is_image_or_video', NULL),
        if(e.image_src IS DISTINCT FROM s.image_src, 'image_src', NULL),
        if(e.downloaded IS DISTINCT FROM s.downloaded, 'downloaded', NULL),
        if(e.save_location IS DISTINCT FROM s.save_location, 'save_location', NULL)
    ) AS differing
    FROM candidate_events e LEFT JOIN post_store s USING (unique_id)
)
