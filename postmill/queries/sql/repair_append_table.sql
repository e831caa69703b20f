WITH counts AS (
    SELECT unique_id, clean_count(follower_count) AS source_count
    FROM source_posts
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY post_index DESC) = 1
), repaired AS (
    SELECT a.* REPLACE (
               coalesce(a.follower_count, source_count) AS follower_count,
               replace(a.is_image_or_video, 'multi-video(story page format)', 'video')
                   AS is_image_or_video
           ),
           a.is_image_or_video IN ('video', 'multi-video(story page format)') AS is_video
    FROM appended_posts a LEFT JOIN counts USING (unique_id)
    WHERE a.unique_id IS NOT NULL
)
SELECT unique_id, category, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location, count(*) AS n_copies
FROM repaired
GROUP BY ALL
