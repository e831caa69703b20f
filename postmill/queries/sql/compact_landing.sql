SELECT landed_at::DATE AS dt,
       array_to_string(list_slice(string_split(object_key, '/'), 1, -2), '/') AS folder,
       count(*) AS n_objects, sum(strlen(body))::BIGINT AS n_bytes,
       min(object_key) AS first_key, max(object_key) AS last_key,
       sum(('0x' || left(md5(object_key || body), 8))::BIGINT)::BIGINT AS checksum
FROM landed_objects
GROUP BY ALL
