-- One row per event and tag.
SELECT DISTINCT event_id, unique_id, ts, tag
FROM (
    SELECT event_id, unique_id, ts, trim(unnest(string_split(lower(tag_list), ',')), ' ') AS tag
    FROM clean_events
)
WHERE tag <> ''
