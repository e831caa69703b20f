-- Everything that should hold JSON. doc is null unless it does.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text::JSON END AS doc
FROM (
    SELECT 'topic' AS origin, msg_partition, msg_offset, msg_ts AS ts,
           msg_value IS NULL AS is_null, try(decode(msg_value)) AS text
    FROM (SELECT DISTINCT msg_partition, msg_offset, msg_ts, msg_value FROM topic_messages)
    UNION ALL BY NAME
    SELECT 'landing' AS origin, object_key, landed_at AS ts, body IS NULL AS is_null, body AS text
    FROM landed_objects
    UNION ALL BY NAME
    SELECT 'request' AS origin, request_id, received_at AS ts, body IS NULL AS is_null, body AS text
    FROM api_requests
)
