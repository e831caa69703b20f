SELECT post_index,
       CASE WHEN count(s.post_index) = 0 THEN 'not_in_source'
           WHEN count(event_id) = 0 THEN 'never_posted' ELSE 'only_rejected' END AS status,
       min(s.unique_id) AS unique_id, count(event_id) AS n_events, max(ts) AS last_ts
FROM source_posts s
FULL JOIN (SELECT * FROM clean_events WHERE post_index IS NOT NULL) USING (post_index)
GROUP BY 1
HAVING count(s.post_index) = 0 OR count(*) FILTER (is_complete) = 0
