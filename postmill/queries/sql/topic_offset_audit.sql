SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) - count(DISTINCT msg_offset) AS n_redelivered,
       min(msg_offset) - 1
           - lag(max(msg_offset)) OVER (PARTITION BY msg_partition ORDER BY run) AS n_missing_before
FROM (
    SELECT msg_partition, msg_offset,
           msg_offset - dense_rank() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run
    FROM topic_messages
)
GROUP BY msg_partition, run
