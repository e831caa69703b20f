SELECT category, count(keyed) AS n_keyed, count(appended) AS n_appended, count(source) AS n_source,
       count(*) FILTER (follower_count >= 10000) AS n_popular_keyed
FROM (
    SELECT category, follower_count, 1 AS keyed FROM post_store
    UNION ALL BY NAME SELECT category, 1 AS appended FROM appended_posts
    UNION ALL BY NAME SELECT category, 1 AS source FROM source_posts
)
GROUP BY category
