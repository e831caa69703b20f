WITH RECURSIVE sent AS (
    SELECT DISTINCT unique_id, post_index, nullif(image_src, '') AS image
    FROM post_events
    WHERE unique_id IS NOT NULL
), links AS (
    SELECT a.unique_id AS one, b.unique_id AS other FROM sent a JOIN sent b USING (post_index)
    UNION
    SELECT a.unique_id, b.unique_id FROM sent a JOIN sent b USING (image)
), reach AS (
    SELECT unique_id, unique_id AS member FROM sent
    UNION
    SELECT unique_id, other FROM reach JOIN links ON one = member
)
SELECT unique_id, min(member) AS group_id, count(*) AS group_size
FROM reach
GROUP BY unique_id
