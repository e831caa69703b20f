WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY unique_id ORDER BY ts) > INTERVAL 30 MINUTE AS is_gap
    FROM (SELECT DISTINCT event_id, unique_id, ts FROM post_events WHERE unique_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (is_gap) OVER (PARTITION BY unique_id ORDER BY ts) AS session
    FROM gaps
)
SELECT unique_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events
FROM numbered
GROUP BY unique_id, session
