SELECT category, count(*) AS n_posts, count(known) AS n_known,
       quantile_cont(known, 0.25) AS p25, quantile_cont(known, 0.5) AS p50,
       quantile_cont(known, 0.75) AS p75, quantile_cont(known, 0.99) AS p99
FROM (SELECT category, if(follower_count > 0, follower_count, NULL) AS known FROM post_store)
GROUP BY category
