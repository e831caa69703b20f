SELECT dt, outcome, count(*) AS n_requests, count(*) / of_day AS share
FROM (
    SELECT ts::DATE AS dt, unnest(string_split(if(errors = '', 'accepted', errors), ',')) AS outcome
    FROM json_records
    WHERE origin = 'request'
)
JOIN (SELECT received_at::DATE AS dt, count(*) AS of_day FROM api_requests GROUP BY ALL) USING (dt)
GROUP BY dt, outcome, of_day
