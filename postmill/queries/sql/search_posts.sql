SELECT unique_id, category, title, sum(weight)::BIGINT AS score
FROM (
    SELECT *, translate(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM (
        SELECT unique_id, category, title,
               unnest([title, tag_list, description]) AS text, unnest([3, 2, 1]) AS weight
        FROM post_store
    )
)
WHERE word IN ('weekend', 'guide')
GROUP BY ALL
HAVING count(DISTINCT word) = 2
