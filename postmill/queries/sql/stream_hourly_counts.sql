SELECT date_trunc('hour', ts) AS hour_start, category, count(*) AS n_events,
       count(*) FILTER (is_video) AS n_videos, count(*) FILTER (downloaded = 1) AS n_downloaded,
       max(follower_count) AS max_followers
FROM clean_events
GROUP BY ALL
