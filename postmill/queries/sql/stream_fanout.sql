WITH messages AS (
    SELECT msg_partition, msg_ts::DATE AS dt, count(DISTINCT msg_offset) AS n_messages,
           count(DISTINCT msg_offset) FILTER (msg_value IS NOT NULL) AS n_landed,
           max(msg_offset) AS last_offset
    FROM topic_messages
    GROUP BY ALL
), records AS (
    SELECT msg_partition, ts::DATE AS dt, count(*) FILTER (errors = '') AS valid,
           count(*) FILTER (errors <> '') AS rejected
    FROM json_records
    WHERE origin = 'topic'
    GROUP BY ALL
)
SELECT msg_partition, dt, n_messages, n_landed, coalesce(valid, 0) AS n_clean,
       coalesce(rejected, 0) AS n_quarantined, last_offset
FROM messages LEFT JOIN records USING (msg_partition, dt)
