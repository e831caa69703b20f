SELECT unique_id, count(*) AS n_readings,
       first(follower_count ORDER BY ts, event_id) AS first_count,
       last(follower_count ORDER BY ts, event_id) AS last_count,
       max(follower_count) AS peak_count,
       (last_count - first_count) / first_count AS growth,
       (last_count - first_count) / (nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) / 86400e6)
           AS gain_per_day
FROM clean_events
WHERE unique_id IS NOT NULL AND follower_count > 0
GROUP BY unique_id
HAVING count(*) > 1
