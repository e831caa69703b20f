-- The last landed record of each index.
SELECT *
FROM clean_records
WHERE origin = 'landing'
QUALIFY row_number() OVER (
    PARTITION BY post_index ORDER BY ts DESC, object_key DESC, pos DESC
) = 1
