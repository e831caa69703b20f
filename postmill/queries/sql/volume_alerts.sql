WITH counts AS (
    SELECT category, date_trunc('hour', ts) AS hour_start, count(DISTINCT event_id) AS n
    FROM post_events
    GROUP BY ALL
), grid AS (
    SELECT category, unnest((
        SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM counts
    )) AS hour_start
    FROM (SELECT DISTINCT category FROM counts WHERE category IS NOT NULL)
), totals AS (
    SELECT category, hour_start, coalesce(n, 0) AS n_events,
           sum(coalesce(n, 0)) OVER (
               PARTITION BY category ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
           )::BIGINT AS n_before
    FROM grid LEFT JOIN counts USING (category, hour_start)
)
SELECT *,
       CASE WHEN n_events >= 3 AND 6 * n_events > n_before THEN 'spike'
           WHEN n_before >= 48 AND 96 * n_events < n_before THEN 'drop' END AS alert
FROM totals
WHERE alert IS NOT NULL AND hour_start >= (SELECT min(hour_start) + INTERVAL 24 HOUR FROM counts)
