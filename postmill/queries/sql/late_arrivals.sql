SELECT arrived_at::DATE AS dt, count(*) AS n_events,
       count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 60) AS n_over_minute,
       count(*) FILTER (delay > 3600) AS n_over_hour,
       count(*) FILTER (delay > 86400) AS n_over_day,
       count(*) FILTER (ts::DATE < arrived_at::DATE) AS n_earlier_day,
       max(delay) AS max_delay_seconds,
       count(*) FILTER (ts < newest - INTERVAL 1 HOUR) AS n_behind
FROM (
    SELECT *, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay,
           max(ts) OVER (
               ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
           ) AS newest
    FROM (SELECT DISTINCT event_id, ts, arrived_at FROM post_events)
)
GROUP BY ALL
