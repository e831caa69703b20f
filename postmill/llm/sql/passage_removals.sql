WITH split AS (
  SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS phrase
  FROM placed
), judged AS (
  SELECT doc_id, i, word, i + 49 <= n AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
  FROM windows
), covered AS (
  SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS is_removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
