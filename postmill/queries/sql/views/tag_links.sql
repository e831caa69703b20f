-- Tags that share stored posts, in both directions.
SELECT a.tag, b.tag AS other, count(*) AS n_both
FROM store_tags a JOIN store_tags b ON a.unique_id = b.unique_id AND a.tag <> b.tag
GROUP BY ALL
