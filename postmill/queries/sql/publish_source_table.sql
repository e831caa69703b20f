WITH members AS (
    SELECT post_index,
           unnest(range(11)) AS place,
           unnest(['category', 'index', 'unique_id', 'title', 'description', 'follower_count',
                   'tag_list', 'is_image_or_video', 'image_src', 'downloaded', 'save_location'])
               AS name,
           unnest([category, post_index::VARCHAR, unique_id, title, description, follower_count,
                   tag_list, is_image_or_video, image_src, downloaded::VARCHAR, save_location])
               AS content
    FROM source_posts
), encoded AS (
    SELECT *,
           CASE
               WHEN content IS NULL THEN 'null'
               WHEN name IN ('index', 'downloaded') THEN content
               ELSE concat('"', array_to_string([
                   CASE
                       WHEN c IN ('"', '\') THEN '\' || c
                       WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn.fr'[unicode(c) - 7]
                       WHEN unicode(c) BETWEEN 32 AND 126 THEN c
                       WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                       ELSE printf('\u%04x\u%04x',
                                   55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
                   END
                   FOR c IN regexp_extract_all(content, '(?s).')
               ], ''), '"')
           END AS json_text
    FROM members
)
SELECT post_index,
       '{' || string_agg('"' || name || '": ' || json_text, ', ' ORDER BY place) || '}' AS message
FROM encoded
GROUP BY post_index
