-- One row per stored post and tag.
SELECT DISTINCT unique_id, category, tag
FROM (
    SELECT unique_id, category, trim(unnest(string_split(lower(tag_list), ',')), ' ') AS tag
    FROM post_store
)
WHERE tag <> ''
