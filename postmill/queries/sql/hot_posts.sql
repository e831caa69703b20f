SELECT arrived_at::DATE AS dt,
       row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, unique_id)::INTEGER AS place,
       unique_id, count(*) AS n_writes, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM post_events
WHERE unique_id IS NOT NULL
GROUP BY dt, unique_id
QUALIFY place <= 10
