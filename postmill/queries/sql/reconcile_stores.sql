SELECT coalesce(s.unique_id, a.unique_id) AS unique_id,
       count(a.unique_id) AS n_appended,
       count(*) FILTER (
           s.unique_id = a.unique_id
           AND s.category IS NOT DISTINCT FROM a.category
           AND s.title IS NOT DISTINCT FROM a.title
           AND s.description IS NOT DISTINCT FROM a.description
           AND s.tag_list IS NOT DISTINCT FROM a.tag_list
           AND s.is_image_or_video IS NOT DISTINCT FROM a.is_image_or_video
           AND s.image_src IS NOT DISTINCT FROM a.image_src
           AND s.downloaded IS NOT DISTINCT FROM a.downloaded
           AND s.save_location IS NOT DISTINCT FROM a.save_location
       ) AS n_matching,
       count(*) FILTER (
           s.unique_id = a.unique_id AND s.follower_count IS DISTINCT FROM a.follower_count
       ) AS n_count_differs,
       CASE WHEN n_appended = 0 THEN 'keyed_only' WHEN count(s.unique_id) = 0 THEN 'appended_only'
           WHEN n_matching = n_appended THEN 'same' ELSE 'differs' END AS status
FROM post_store s
FULL JOIN (SELECT * FROM appended_posts WHERE unique_id IS NOT NULL) a ON s.unique_id = a.unique_id
GROUP BY 1
