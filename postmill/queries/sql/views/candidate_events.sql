-- The latest complete event of each post.
SELECT *
FROM clean_events
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ts DESC, event_id DESC) = 1
