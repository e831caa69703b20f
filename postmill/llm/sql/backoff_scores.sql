WITH split AS (
  SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS i FROM split
), grams AS (
  SELECT *, lag(w) OVER along AS v, lag(w, 2) OVER along AS u
  FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY i)
), elsewhere AS (
  SELECT doc_id, i,
    count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
    count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
    count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
    count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
  FROM grams
), scored AS (
  SELECT doc_id, (c1 > 0)::INT + (c2 > 0)::INT + (c3 > 0)::INT AS matched,
    ln(CASE matched
      WHEN 3 THEN c3 / lag(c2) OVER along WHEN 2 THEN c2 / lag(c1) OVER along
      WHEN 1 THEN c1 / c0 ELSE 1 / (c0 + 1) END) + (least(i, 3) - matched) * ln(0.4) AS word_score
  FROM elsewhere WINDOW along AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(matched) AS n_words, coalesce(sum(word_score), 0) AS log_score,
  exp(-avg(word_score)) AS perplexity,
  count(*) FILTER (matched = 0) AS n_unknown, count(*) FILTER (matched = 1) AS n_unigrams,
  count(*) FILTER (matched = 2) AS n_bigrams, count(*) FILTER (matched = 3) AS n_trigrams
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
