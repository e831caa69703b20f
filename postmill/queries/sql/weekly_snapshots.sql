WITH posts AS (
    SELECT * FROM clean_events WHERE unique_id IS NOT NULL
), states AS (
    SELECT *
    FROM (SELECT DISTINCT date_trunc('week', ts)::DATE AS week_start FROM posts)
    JOIN posts ON ts < week_start + 7
    QUALIFY row_number() OVER (
        PARTITION BY week_start, unique_id ORDER BY ts DESC, event_id DESC
    ) = 1
)
SELECT week_start, category, count(*) AS n_posts, count(*) FILTER (downloaded = 1) AS n_downloaded,
       max(follower_count) AS max_followers
FROM states
GROUP BY ALL
