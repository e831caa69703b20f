WITH sized AS (
    SELECT post_index,
           strlen(concat(category, post_index, unique_id, title, description, follower_count,
                         tag_list, is_image_or_video, image_src, downloaded, save_location)) AS size
    FROM source_posts
), placed AS (
    SELECT *, (sum(size) OVER (ORDER BY post_index) - size) * 16 // sum(size) OVER () AS region
    FROM sized
)
SELECT region::BIGINT AS region, min(post_index) AS first_index, max(post_index) AS last_index,
       count(*) AS n_rows, sum(size)::BIGINT AS n_bytes
FROM placed
GROUP BY 1
