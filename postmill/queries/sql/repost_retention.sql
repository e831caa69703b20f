WITH cohorts AS (
    SELECT unique_id, min(ts)::DATE AS cohort_day,
           count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_size
    FROM post_events
    WHERE unique_id IS NOT NULL
    GROUP BY unique_id
)
SELECT cohort_day, (ts::DATE - cohort_day)::INTEGER AS day_offset,
       count(DISTINCT unique_id) AS n_posts, cohort_size, n_posts / cohort_size AS share
FROM post_events JOIN cohorts USING (unique_id)
GROUP BY cohort_day, day_offset, cohort_size
