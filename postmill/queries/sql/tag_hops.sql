WITH RECURSIVE reached (tag, hops, via_tag) USING KEY (tag) AS (
    SELECT 'travel', 0, NULL::VARCHAR
    UNION ALL
    SELECT other, min(hops) + 1, min(r.tag)
    FROM reached r JOIN tag_links l ON l.tag = r.tag
    WHERE other NOT IN (SELECT tag FROM recurring.reached)
    GROUP BY other
)
SELECT tag, hops, via_tag
FROM (SELECT DISTINCT tag FROM store_tags) LEFT JOIN reached USING (tag)
