-- Every window is spelled out. Ids are taken to be unique.
WITH docs AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
  FROM (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS pos
    FROM docs
  )
), judged AS (
  SELECT doc_id, pos, word,
    pos + 20 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, pos) > 1 AS is_repeat
  FROM windows
), kept AS (
  SELECT doc_id, pos, word FROM judged
  QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY pos ROWS 19 PRECEDING)
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY pos) AS text
  FROM kept GROUP BY doc_id
) USING (doc_id)
