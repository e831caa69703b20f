SELECT follower_count AS travel_flw_count
FROM post_store
WHERE category = 'travel'
