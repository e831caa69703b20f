WITH current_objects AS (
    SELECT object_key
    FROM json_records
    WHERE origin = 'landing' AND errors = ''
    QUALIFY rank() OVER (PARTITION BY unique_id ORDER BY ts DESC, object_key DESC) = 1
        OR rank() OVER (PARTITION BY post_index ORDER BY ts DESC, object_key DESC) = 1
), judged AS (
    SELECT object_key, landed_at, body,
           CASE
               WHEN landed_at >= max(landed_at) OVER () - INTERVAL 7 DAY THEN 'recent'
               WHEN object_key IN (SELECT object_key FROM current_objects) THEN 'current'
               WHEN object_key IN (SELECT object_key FROM json_records WHERE errors <> '')
                   THEN 'rejected'
           END AS reason
    FROM landed_objects
)
SELECT * FROM judged WHERE reason IS NOT NULL
