WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM placed
  QUALIFY i <= greatest(n - 4, 1)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
  SELECT a.doc_id, b.doc_id AS other
  FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, min(origin) AS class_id,
  (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
