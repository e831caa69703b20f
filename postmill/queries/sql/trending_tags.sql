WITH weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, tag, count(DISTINCT unique_id) AS n
    FROM event_tags
    WHERE unique_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT w.week_start, w.tag, w.n AS n_posts, coalesce(b.n, 0) AS n_posts_before,
           w.n - coalesce(b.n, 0) AS gain
    FROM weekly w LEFT JOIN weekly b ON b.tag = w.tag AND b.week_start = w.week_start - 7
    WHERE w.week_start > (SELECT min(ts) FROM post_events WHERE unique_id IS NOT NULL)
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag)::INTEGER AS place,
       tag, n_posts, n_posts_before, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 20
