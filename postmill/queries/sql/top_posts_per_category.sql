SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, unique_id)::INTEGER
           AS place,
       unique_id, title, follower_count
FROM post_store
WHERE category IS NOT NULL AND follower_count IS NOT NULL
QUALIFY place <= 10
