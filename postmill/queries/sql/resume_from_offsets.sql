SELECT DISTINCT msg_partition, msg_offset, msg_ts, md5(msg_value) AS value_md5,
       EXISTS (
           SELECT 1 FROM consumer_offsets c
           WHERE c.msg_partition = m.msg_partition AND NOT is_committed AND end_offset > msg_offset
       ) AS maybe_written
FROM topic_messages m
WHERE NOT EXISTS (
    SELECT 1 FROM consumer_offsets c
    WHERE c.msg_partition = m.msg_partition AND is_committed AND end_offset > msg_offset
)
