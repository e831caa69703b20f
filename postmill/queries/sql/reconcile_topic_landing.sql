WITH sent AS (
    SELECT msg_value AS content, count(DISTINCT (msg_partition, msg_offset)) AS n
    FROM topic_messages
    WHERE msg_value IS NOT NULL
    GROUP BY ALL
), landed AS (
    SELECT encode(body) AS content, count(*) AS n FROM landed_objects GROUP BY ALL
)
SELECT md5(content) AS content_md5, coalesce(sent.n, 0) AS n_messages,
       coalesce(landed.n, 0) AS n_objects,
       CASE WHEN landed.n IS NULL THEN 'lost' WHEN sent.n IS NULL THEN 'unknown'
           WHEN landed.n < sent.n THEN 'too_few' ELSE 'too_many' END AS status
FROM sent FULL JOIN landed USING (content)
WHERE sent.n IS DISTINCT FROM landed.n
