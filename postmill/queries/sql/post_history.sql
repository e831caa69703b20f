WITH states AS (
    SELECT *, (category, title, follower_count, tag_list, image_src) AS state
    FROM clean_events
    WHERE unique_id IS NOT NULL
), flagged AS (
    SELECT *, state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY unique_id ORDER BY ts, event_id) AS is_start
    FROM states
), numbered AS (
    SELECT *,
        count(*) FILTER (is_start) OVER (PARTITION BY unique_id ORDER BY ts, event_id) AS version_no
    FROM flagged
)
SELECT unique_id, version_no, category, title, follower_count, tag_list, image_src,
       min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
       count(*) AS n_events
FROM numbered
GROUP BY unique_id, version_no, category, title, follower_count, tag_list, image_src
