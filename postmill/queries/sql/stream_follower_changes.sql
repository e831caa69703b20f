SELECT event_id, unique_id, ts,
       lag(follower_count) OVER (PARTITION BY unique_id ORDER BY ts, event_id) AS old_count,
       follower_count AS new_count
FROM clean_events
WHERE unique_id IS NOT NULL AND follower_count > 0
QUALIFY old_count <> new_count
