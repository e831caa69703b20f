WITH RECURSIVE uses AS (
    SELECT unique_id, tag, (SELECT count(DISTINCT unique_id) FROM store_tags) AS total,
           count(*) OVER (PARTITION BY tag) AS n
    FROM store_tags
    QUALIFY n >= 3 AND 1000 * n >= total
), subsets AS (
    SELECT unique_id, total, tag AS tag_set, tag AS last_tag, 1 AS set_size, n / total AS expected
    FROM uses
    UNION ALL
    SELECT s.unique_id, s.total, tag_set || ',' || tag, tag, set_size + 1, expected * n / s.total
    FROM subsets s JOIN uses u ON u.unique_id = s.unique_id AND tag > last_tag
    WHERE set_size < 4
)
SELECT tag_set, set_size, count(*) AS n_posts, count(*) / total AS support,
       count(*) / total / min(expected) AS lift
FROM subsets
WHERE set_size > 1
GROUP BY tag_set, set_size, total
HAVING count(*) >= 3 AND 1000 * count(*) >= total
