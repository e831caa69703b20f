SELECT msg_partition, msg_offset, object_key, landed_at, object_key IS NULL AS is_overdue
FROM (SELECT *, date_trunc('second', msg_ts) AS sent FROM topic_messages)
LEFT JOIN landed_objects
    ON encode(body) = msg_value AND landed_at BETWEEN sent AND sent + INTERVAL 10 MINUTE
WHERE msg_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY msg_partition, msg_offset ORDER BY landed_at, object_key
) = 1
