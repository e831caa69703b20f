WITH sizes AS (
    SELECT tag, count(*) AS n FROM store_tags GROUP BY tag
), pairs AS (
    SELECT l.tag, other AS related_tag, n_both, n_both / (a.n + b.n - n_both) AS similarity
    FROM tag_links l JOIN sizes a ON a.tag = l.tag JOIN sizes b ON b.tag = l.other
    WHERE n_both >= 2
)
SELECT tag,
       row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag)::INTEGER AS place,
       related_tag, n_both, similarity
FROM pairs
QUALIFY place <= 5
