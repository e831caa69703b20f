CASE
    WHEN $raw = 'User Info Error' THEN 0
    WHEN regexp_full_match($raw, ' *[0-9]+([.][0-9]+)? *[kM]? *') THEN try_cast(floor(
        try_cast(regexp_extract($raw, '[0-9]+([.][0-9]{1,6})?') AS DECIMAL(26, 6))
        * CASE regexp_extract($raw, '[kM]') WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END
    ) AS BIGINT)
END
