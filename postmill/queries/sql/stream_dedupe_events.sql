SELECT event_id, ts, unique_id, category, follower_count
FROM clean_events
