-- Every word of every window is compared at every place. Ids are taken to be unique.
WITH docs AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), items AS (
  SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM benchmark
), postings AS (
  SELECT doc_id, unnest(words) AS term, unnest(range(len(words))) AS pos FROM docs
), counts AS (
  SELECT term, count(*) AS n FROM postings GROUP BY term
), windows AS MATERIALIZED (
  SELECT row_number() OVER () AS window_id, item_id, words[i:i + 9] AS terms
  FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS i FROM items)
  WHERE len(words) > 0
), terms AS (
  SELECT window_id, unnest(terms) AS term, unnest(range(len(terms))) AS place FROM windows
), rarest AS (
  SELECT window_id, term, place FROM terms LEFT JOIN counts USING (term)
  QUALIFY row_number() OVER (PARTITION BY window_id ORDER BY coalesce(n, 0), place) = 1
), expected AS MATERIALIZED (
  SELECT window_id, doc_id, pos - rarest.place AS first, terms.place, terms.term,
    unnest([-1, 0, 1]) AS shift
  FROM rarest JOIN postings USING (term) JOIN terms USING (window_id)
), found AS (
  SELECT window_id, e.doc_id, first, place, min(abs(shift)) AS drift
  FROM expected e JOIN postings p
    ON p.doc_id = e.doc_id AND p.term = e.term AND p.pos = first + place + shift
  GROUP BY ALL
), matches AS (
  SELECT doc_id, item_id, first, len(terms) AS n_terms, max(drift) AS drift
  FROM found JOIN windows USING (window_id)
  GROUP BY window_id, doc_id, item_id, first, len(terms) HAVING count(*) = len(terms)
), hits AS (
  SELECT doc_id, count(DISTINCT pos) AS n_hit
  FROM (SELECT doc_id, unnest(range(first, first + n_terms)) AS pos FROM matches WHERE drift = 0)
  GROUP BY doc_id
), listed AS (
  SELECT doc_id, count(*) FILTER (drift = 0) AS n_items, count(*) FILTER (drift > 0) AS n_near,
    string_agg(item_id, ',' ORDER BY item_id) FILTER (drift = 0) AS item_ids
  FROM (SELECT doc_id, item_id, min(drift) AS drift FROM matches GROUP BY ALL)
  WHERE item_id IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
  coalesce(n_near, 0) AS n_near_items
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN listed USING (doc_id)
