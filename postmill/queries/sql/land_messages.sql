SELECT DISTINCT msg_partition, msg_offset, msg_ts::DATE AS dt,
       strftime(msg_ts, '%Y-%m-%d %H:%M:%S') AS sent_second,
       octet_length(msg_value) AS n_bytes, md5(msg_value) AS value_md5
FROM topic_messages
WHERE msg_value IS NOT NULL
