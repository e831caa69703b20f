SELECT column_name, raw_value, clean_value, count(*) AS n_events
FROM (
    SELECT unnest(['follower_count', 'is_image_or_video', 'tag_list']) AS column_name,
           unnest([r.follower_count, r.is_image_or_video, r.tag_list]) AS raw_value,
           unnest([c.follower_count::VARCHAR, c.is_image_or_video, c.tag_list]) AS clean_value
    FROM (SELECT DISTINCT * FROM post_events) r JOIN clean_events c USING (event_id)
)
GROUP BY ALL
