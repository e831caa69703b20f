SELECT msg_partition, msg_offset, pos,
       CASE WHEN errors = '' THEN 'table' ELSE 'quarantine' END AS destination,
       CASE WHEN errors = '' THEN r.unique_id END AS unique_id,
       CASE WHEN errors = '' THEN clean_count(r.follower_count) END AS follower_count
FROM json_records r
WHERE origin = 'topic'
