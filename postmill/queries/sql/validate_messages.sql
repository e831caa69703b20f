SELECT msg_partition, msg_offset, pos, errors = '' AS is_valid, errors
FROM json_records
WHERE origin = 'topic'
