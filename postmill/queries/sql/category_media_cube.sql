SELECT category, is_video, grouping(category) = 1 AS all_categories,
       grouping(is_video) = 1 AS all_media, count(*) AS n_posts,
       count(DISTINCT nullif(image_src, '')) AS n_images,
       count(*) FILTER (downloaded = 1) AS n_downloaded,
       avg(follower_count) AS mean_followers, max(follower_count) AS max_followers
FROM post_store
GROUP BY CUBE (category, is_video)
HAVING count(*) > 0
