SELECT dt, count(*) AS n_requests, count(DISTINCT body) + count(*) - count(body) AS n_bodies,
       greatest(max(copies), 1) AS most_copies, 1 - n_bodies / n_requests AS repeat_share
FROM (
    SELECT received_at::DATE AS dt, body, count(body) OVER (PARTITION BY dt, body) AS copies
    FROM api_requests
)
GROUP BY dt
