SELECT category, dt, count(*) AS n_events, count(DISTINCT unique_id) AS n_posts,
       count(*) FILTER (sending = 1) AS n_new_posts,
       sum(count(*)) OVER (
           PARTITION BY category ORDER BY dt RANGE INTERVAL 6 DAY PRECEDING
       )::BIGINT AS events_7d
FROM (
    SELECT *, ts::DATE AS dt,
           row_number() OVER (PARTITION BY unique_id ORDER BY ts, event_id) AS sending
    FROM clean_events
    WHERE unique_id IS NOT NULL
)
GROUP BY category, dt
