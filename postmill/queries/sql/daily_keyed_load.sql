WITH objects AS (
    SELECT (landed_at - INTERVAL 8 HOUR)::DATE + 1 AS run_date, count(*) AS n_objects
    FROM landed_objects
    GROUP BY ALL
), records AS (
    SELECT (ts - INTERVAL 8 HOUR)::DATE + 1 AS run_date,
           CASE WHEN errors = '' THEN unique_id END AS valid_id
    FROM json_records
    WHERE origin = 'landing'
), counts AS (
    SELECT run_date, count(valid_id) AS n_valid, count(*) - count(valid_id) AS n_rejected,
           count(DISTINCT valid_id) AS n_keys
    FROM records
    GROUP BY ALL
), debuts AS (
    SELECT min(run_date) AS debut
    FROM records ANTI JOIN post_store ON valid_id = unique_id
    WHERE valid_id IS NOT NULL
    GROUP BY valid_id
)
SELECT run_date, n_objects, coalesce(n_valid, 0) AS n_valid,
       coalesce(n_rejected, 0) AS n_rejected, coalesce(n_keys, 0) AS n_keys,
       (SELECT count(*) FROM debuts WHERE debut = run_date) AS n_new_keys,
       (SELECT count(*) FROM debuts WHERE debut <= run_date)
           + (SELECT count(*) FROM post_store) AS table_rows
FROM objects LEFT JOIN counts USING (run_date)
