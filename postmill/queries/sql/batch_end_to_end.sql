SELECT unique_id, follower_count AS travel_flw_count
FROM clean_records
WHERE origin = 'request'
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ts DESC, request_id DESC) = 1
    AND category = 'travel'
