"""Detect benchmark contamination in a corpus using a positional inverted index.

The index has a posting ``(term, doc, position)`` for each word. Phrase lookup starts from the
rarest term: each of its positions, minus the term's offset in the phrase, is a candidate start
position. Candidates are intersected with the postings of the second rarest term, and the few that
remain with those of all terms. Intersections join on document and position, so frequent words do
not cause skew. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.llm.corpus import document_key, unique_column_name, sanitized_text
from paytide.operators.joins import broadcast_if_small
from paytide.operators.rows import compute_once
from paytide.operators.sizes import fits_broadcast
from paytide.runtime import materialize, materialize_with_cleanup

# A word is a run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel term appended to each corpus row. Its position equals the row's word count.
_END_MARKER = ""
_OCCURRENCE_KEYS = ("phrase_id", "doc", "start")


def words() -> Column:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    lowercased = F.translate(sanitized_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Materialize the inverted index, pruned to ``terms`` if they are few enough to broadcast."""
    exploded_terms = F.posexplode(F.concat(words(), F.array(F.lit(_END_MARKER)))).alias(
        "position", "term"
    )
    postings = docs.select(document_key(), "text").select("doc", exploded_terms)
    if terms is not None:
        lookup_terms = terms.select("term").union(
            docs.sparkSession.range(1).select(F.lit(_END_MARKER))
        )
        postings = _prune_postings(postings, lookup_terms, "term")
    return materialize(postings.select("term", "doc", "position"))


def build_benchmark_windows(benchmark: DataFrame, window_size: int = 10) -> DataFrame:
    """Return ``(item_id, phrase_id, terms)`` for each sliding window of ``window_size`` words.

    A shorter item produces a single window, and an item with no words produces none.
    """
    items = compute_once(benchmark, ["item_id"], words=words()).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    terms = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_size))
    )
    windows = items.select("item_id", terms.alias("terms"))
    return windows.withColumn("phrase_id", F.xxhash64("terms")).distinct()


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return all matches of the ``(phrase_id, terms)`` rows as ``(phrase_id, doc, start, drift)``.

    Exact matches have a ``drift`` of 0. A positive ``slop`` also allows proximity matches, where
    every word is within ``drift <= slop`` of its expected position relative to the rarest term.
    """
    probes = materialize(_rank_terms_by_rarity(index, phrases))
    rarest = broadcast_if_small(probes.filter("rarity = 0"))
    start = (F.col("position") - F.col("offset")).alias("start")
    candidates = index.join(rarest, "term").select("phrase_id", "doc", start)

    second_rarest = probes.filter(
        F.col("rarity") == F.least(F.lit(1), F.col("n_terms") - 1)
    )
    candidates = materialize(
        _join_postings(candidates, second_rarest, index, slop)
        .select(*_OCCURRENCE_KEYS)
        .distinct()
    )

    hits = _join_postings(
        candidates, probes, _prune_postings(index, candidates, "doc"), slop
    )
    by_term = hits.groupBy(*_OCCURRENCE_KEYS, "n_terms", "offset").agg(
        F.min(F.abs("shift")).alias("drift")
    )
    by_candidate = by_term.groupBy(*_OCCURRENCE_KEYS, "n_terms").agg(
        F.count("*").alias("n_found"), F.max("drift").alias("drift")
    )
    return by_candidate.filter("n_found = n_terms").select(*_OCCURRENCE_KEYS, "drift")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, slop: int = 0
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` with a benchmark's ``(item_id, text)`` rows.

    Returns ``doc_id``, the document key ``doc``, ``n_words``, ``n_hit`` (words covered by an exact
    window match), ``item_ids`` (items with an exact match, sorted as strings),
    ``near_item_ids`` (items that match only within ``slop``) and ``contaminated``.

    Null or empty text has no words. Duplicate rows each get the same result, and item ids are
    deduplicated. Items with a null id count toward ``n_hit`` but are not listed. Other columns
    are ignored.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_size))
    index = build_index(docs, windows.select(F.explode("terms").alias("term")))
    items = windows.select(
        "phrase_id", F.col("item_id").cast("string"), F.size("terms").alias("n_terms")
    )
    matches = find_phrases(index, windows, slop).join(
        broadcast_if_small(items), "phrase_id"
    )

    is_exact = F.col("drift") == 0
    hit_positions = F.when(
        is_exact, F.sequence("start", F.col("start") + F.col("n_terms") - 1)
    )
    hits = matches.withColumn("position", F.explode_outer(hit_positions)).groupBy("doc")
    hits = hits.agg(
        F.size(F.collect_set("position")).alias("n_hit"),
        F.collect_set(F.when(is_exact, F.col("item_id"))).alias("exact"),
        F.collect_set("item_id").alias("near"),
    )
    doc_lengths = index.filter(F.col("term") == _END_MARKER).select(
        "doc", F.col("position").alias("n_words")
    )
    empty_array = F.array().cast("array<string>")
    return doc_lengths.join(materialize(hits), "doc", "left").select(
        "doc.doc_id",
        "doc",
        F.col("n_words").cast("bigint"),
        F.zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        F.sort_array(F.coalesce("exact", empty_array)).alias("item_ids"),
        F.sort_array(F.coalesce(F.array_except("near", "exact"), empty_array)).alias(
            "near_item_ids"
        ),
        (F.zeroifnull("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window. Rows with null or empty text are kept."""
    join_key = unique_column_name(docs, "doc")

    def find_contaminated_keys() -> DataFrame:
        contaminated = find_contamination(docs, benchmark, window_size).filter(
            "contaminated"
        )
        return contaminated.select(F.col("doc").alias(join_key)).distinct()

    contaminated_keys = broadcast_if_small(
        materialize_with_cleanup(find_contaminated_keys)
    )
    return docs.join(contaminated_keys, document_key() == F.col(join_key), "left_anti")


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each ``term`` of a phrase with its ``offset`` and zero-based ``rarity`` rank.

    Phrases with a term that is missing from the corpus cannot match and are dropped.
    """
    terms = phrases.select("phrase_id", F.posexplode("terms").alias("offset", "term"))
    term_counts = materialize(
        _prune_postings(index, terms, "term").groupBy("term").count()
    )
    probe = F.struct(F.zeroifnull("count").alias("count"), "offset", "term")
    phrase_probes = terms.join(term_counts, "term", "left").groupBy("phrase_id")
    phrase_probes = phrase_probes.agg(
        F.sort_array(F.collect_set(probe)).alias("probes")
    )
    ranked = phrase_probes.filter(F.col("probes")[0]["count"] > 0).select(
        "phrase_id",
        F.size("probes").alias("n_terms"),
        F.posexplode("probes").alias("rarity", "of"),
    )
    return ranked.select("phrase_id", "n_terms", "rarity", "of.offset", "of.term")


def _join_postings(
    candidates: DataFrame, probes: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Return a row for each candidate, probe term and ``shift`` that has a matching posting."""
    expected_postings = (
        candidates.join(broadcast_if_small(probes), "phrase_id")
        .withColumn("shift", F.explode(F.lit(list(range(-slop, slop + 1)))))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    return expected_postings.join(
        _prune_postings(index, probes, "term"), ["doc", "position", "term"], "left_semi"
    )


def _prune_postings(postings: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Filter postings to the keys in ``lookup``, only if a broadcast can avoid shuffling them."""
    lookup_keys = lookup.select(join_key).distinct()
    if fits_broadcast(lookup_keys):
        return postings.join(F.broadcast(lookup_keys), join_key, "left_semi")
    return postings
