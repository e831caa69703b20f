SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY count(DISTINCT unique_id) DESC, tag
       )::INTEGER AS place,
       tag, count(DISTINCT unique_id) AS n_posts
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM event_tags
    WHERE unique_id IS NOT NULL
)
GROUP BY window_start, tag
QUALIFY place <= 10
