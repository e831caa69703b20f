WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
  SELECT doc_id, item_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
  FROM texts
), ahead AS (
  SELECT *, list(word) OVER (
    PARTITION BY doc_id, item_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
  FROM placed
), windows AS (
  SELECT item_id, phrase, len(phrase) AS size FROM ahead
  WHERE item_id IS NOT NULL AND len(phrase) = least(n, 13)
), offered AS (
  SELECT doc_id, i, phrase[:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM windows)
  WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(i, i + size)) AS place FROM offered JOIN windows USING (phrase))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
