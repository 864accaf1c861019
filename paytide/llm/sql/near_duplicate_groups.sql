-- Every two documents that share a shingle are compared. Ids are taken to be unique.
WITH RECURSIVE docs AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS pos
    FROM docs
  )
  QUALIFY pos = 0 OR pos + 5 <= n
), sizes AS (
  SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
  SELECT one, other
  FROM (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
  ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM docs
  UNION
  SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
  (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
