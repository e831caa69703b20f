SELECT '/' || array_to_string(pieces[1:depth], '/') AS folder, depth::INTEGER AS depth,
       count(*) FILTER (depth = len(pieces)) AS n_direct, count(*) AS n_posts,
       count(DISTINCT image_src) AS n_images, count(*) - count(DISTINCT image_src) AS n_redundant
FROM (
    SELECT *, unnest(range(len(pieces) + 1)) AS depth
    FROM (
        SELECT image_src, regexp_extract_all(save_location, '[^/]+') AS pieces
        FROM post_store
        WHERE downloaded = 1 AND image_src <> '' AND starts_with(save_location, '/')
    )
)
GROUP BY 1, 2
