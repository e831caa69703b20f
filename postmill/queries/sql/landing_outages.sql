SELECT folder, landed_at AS silent_from, coalesce(resumed, max(landed_at) OVER ()) AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS n_seconds,
       resumed IS NULL AS is_ongoing
FROM (
    SELECT array_to_string(list_slice(string_split(object_key, '/'), 1, -2), '/') AS folder,
           landed_at, lead(landed_at) OVER (PARTITION BY folder ORDER BY landed_at) AS resumed
    FROM landed_objects
)
QUALIFY n_seconds > 3600
