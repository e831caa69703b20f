SELECT dt, field_name, count(*) AS n_events,
       count(*) FILTER (NOT is_complete) AS n_rejected,
       count(*) FILTER (raw IS NULL) AS n_null,
       count(*) FILTER (raw = '') AS n_empty,
       count(*) FILTER (cleaned <> raw) AS n_changed,
       count(*) FILTER (raw IS NOT NULL AND cleaned IS NULL) AS n_lost
FROM (
    SELECT r.arrived_at::DATE AS dt, c.is_complete,
           unnest(['category', 'post_index', 'unique_id', 'title',
                   'description', 'follower_count', 'tag_list',
                   'is_image_or_video', 'image_src', 'downloaded',
                   'save_location']) AS field_name,
           unnest([r.category, r.post_index::VARCHAR, r.unique_id, r.title,
                   r.description, r.follower_count::VARCHAR, r.tag_list,
                   r.is_image_or_video, r.image_src, r.downloaded::VARCHAR,
                   r.save_location]) AS raw,
           unnest([c.category, c.post_index::VARCHAR, c.unique_id, c.title,
                   c.description, c.follower_count::VARCHAR, c.tag_list,
                   c.is_image_or_video, c.image_src, c.downloaded::VARCHAR,
                   c.save_location]) AS cleaned
    FROM (SELECT DISTINCT * FROM post_events) r JOIN clean_events c USING (event_id)
)
GROUP BY ALL
