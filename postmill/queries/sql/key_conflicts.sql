SELECT unique_id, post_index,
       count(*) OVER (PARTITION BY unique_id) AS n_indexes,
       count(*) OVER (PARTITION BY post_index) AS n_ids,
       count(DISTINCT event_id) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM post_events
WHERE unique_id IS NOT NULL AND post_index IS NOT NULL
GROUP BY unique_id, post_index
QUALIFY n_indexes > 1 OR n_ids > 1
