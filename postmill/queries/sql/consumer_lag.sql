WITH messages AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM topic_messages
), owners AS (
    SELECT msg_partition, msg_offset, min(batch_id) AS batch_id
    FROM messages JOIN consumer_offsets USING (msg_partition)
    WHERE end_offset > msg_offset
    GROUP BY ALL
), sizes AS (
    SELECT msg_partition, batch_id, count(*) AS n FROM owners GROUP BY ALL
), heads AS (
    SELECT msg_partition, batch_id,
           coalesce(min(msg_offset) FILTER (msg_ts > planned_at), max(msg_offset) + 1) AS head
    FROM messages JOIN consumer_offsets USING (msg_partition)
    GROUP BY ALL
)
SELECT msg_partition, batch_id, coalesce(n, 0) AS n_messages,
       greatest(head - end_offset, 0) AS offset_lag,
       (epoch_us(planned_at)
           - lag(epoch_us(planned_at)) OVER (PARTITION BY msg_partition ORDER BY batch_id)
       ) / 1e6 AS interval_seconds
FROM consumer_offsets
LEFT JOIN sizes USING (msg_partition, batch_id)
LEFT JOIN heads USING (msg_partition, batch_id)
