SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag)::INTEGER AS place,
       tag, count(*) AS n_posts, count(*) / total AS share
FROM store_tags
JOIN (SELECT category, count(*) AS total FROM post_store GROUP BY ALL) USING (category)
GROUP BY category, tag, total
QUALIFY place <= 10
