WITH RECURSIVE nodes AS (
    SELECT tag, count(*) AS n_neighbours, sum(n_both) AS weight, count(*) OVER () AS n
    FROM tag_links
    GROUP BY tag
), ranks AS (
    SELECT 0 AS step, tag, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, other, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * n_both / weight)
    FROM ranks JOIN nodes USING (tag) JOIN tag_links USING (tag)
    WHERE step < 10
    GROUP BY step, other, n
)
SELECT tag, n_neighbours, score
FROM ranks JOIN nodes USING (tag)
WHERE step = 10
