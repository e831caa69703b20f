SELECT event_id, e.unique_id, s.unique_id IS NOT NULL AS is_known, s.category AS stored_category,
       CASE WHEN is_known THEN e.category IS DISTINCT FROM s.category END AS category_changed,
       CASE WHEN e.follower_count > 0 AND s.follower_count > 0
           THEN e.follower_count - s.follower_count END AS follower_change
FROM clean_deliveries e LEFT JOIN post_store s ON s.unique_id = e.unique_id
