SELECT image_src, count(*) AS n_posts, max(ts) AS last_tried, max(follower_count) AS max_followers
FROM (
    SELECT *
    FROM clean_events
    WHERE unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ts DESC, event_id DESC) = 1
)
ANTI JOIN (
    SELECT image_src FROM post_events WHERE downloaded = 1
    UNION SELECT image_src FROM post_store WHERE downloaded = 1
) USING (image_src)
WHERE downloaded = 0 AND image_src <> ''
GROUP BY image_src
