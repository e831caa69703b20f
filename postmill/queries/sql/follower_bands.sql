SELECT category, band_start,
       count(*) FILTER (is_image_or_video = 'image') AS n_image,
       count(*) FILTER (is_image_or_video = 'video') AS n_video,
       count(*) - n_image - n_video AS n_other,
       sum(count(*)) OVER (PARTITION BY category ORDER BY band_start)
           / sum(count(*)) OVER (PARTITION BY category) AS cumulative_share
FROM (
    SELECT *,
           if(follower_count >= 1, '1' || repeat('0', length(follower_count::VARCHAR) - 1), '0')
               ::BIGINT AS band_start
    FROM post_store
)
GROUP BY category, band_start
