"""Exact self-join of documents on the Jaccard similarity of their word n-grams (shingles).

1. Sort shingles in a global order, frequent ones last, and deduplicate identical shingle sets.
2. Apply prefix filtering: similar sets must share several tokens in their prefixes, roughly the
   first quarter of each set. Only prefixes are shuffled to find the sets that can have a match.
3. Index each candidate set in one prefix tree under its blocking key (``home``), the most frequent
   token in its prefix. It also probes the higher-ranked blocking keys that hold a possible match.
4. Join the indexed and probing sets for each key with ``prefix_tree``, splitting skewed keys into
   blocks. Each block returns a spanning forest and link counts instead of pairs, so the row count
   stays linear.

Shingles are identified by a 58-bit hash. Two texts of a million words each have a 1 in 300,000
chance of a hash collision, which changes their overlap by one.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from paytide.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_lists,
    split_text_batches,
    with_arrow_columns,
)
from paytide.llm.blocks import JoinSide, cogroup_in_blocks
from paytide.llm.corpus import (
    document_order,
    document_key,
    unique_column_name,
    sanitized_text,
)
from paytide.llm.prefix_tree import find_similar_sets
from paytide.llm.words import Words, ngram_hashes
from paytide.operators.components import connected_components
from paytide.operators.joins import broadcast_if_small
from paytide.runtime import materialize, materialize_with_cleanup, release_shuffles

# A token packs a shingle's frequency level, followed by this many bits of its hash.
_HASH_BITS = 58
# Minimum document frequency within a batch for a shingle to count as common in that batch.
_MIN_COMMON_COUNT = 3
_LEVEL_TABLE_BITS = 22
# Extend each prefix by this percentage of the set size. Similar sets then share at least that many
# prefix tokens, which filters out sets that only share a few shingles by chance.
_SURPLUS_PERCENT = 3
# Maximum number of sets and tokens on each side of a block.
_BLOCK_SETS = 256
_BLOCK_TOKENS = 250_000


def find_similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose ``n``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Returns, for each row: ``doc_id``, the document key ``doc``, ``n_shingles``, ``n_links`` (the
    number of other rows linked to it, including duplicates), and the id (``component_id``) and key
    (``first_doc``) of the first document in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``n`` words
    forms one shingle; a text that is null or has no words is never linked. The threshold is
    inclusive. Repeated rows count as duplicates of each other. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be between 1 and 100 percent")
    texts = docs.select(document_key(), sanitized_text())
    levels = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(texts, n)
    )
    sketches = with_arrow_columns(
        texts,
        partial(_compute_sketches, levels, n, percent),
        F.col("text"),
        size="int",
        digest="binary",
        prefix="array<bigint>",
    )
    sketches = materialize(sketches.drop("text"))
    sets = materialize(_deduplicate_sets(sketches))
    release_shuffles(docs.sparkSession)

    assignments = materialize(_assign_blocking_keys(sets, percent))
    release_shuffles(docs.sparkSession)
    links = materialize(
        _join_on_blocking_keys(
            _recompute_token_sets(texts, sets, assignments, levels, n),
            assignments,
            percent,
        )
    )
    groups = materialize(_find_duplicate_groups(sets, links))
    first_doc = F.coalesce("first_doc", "doc")
    return sketches.join(groups, "digest", "left").select(
        "doc.doc_id",
        "doc",
        F.col("size").cast("bigint").alias("n_shingles"),
        F.zeroifnull("n_links").alias("n_links"),
        first_doc["doc_id"].alias("component_id"),
        first_doc.alias("first_doc"),
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group of near-duplicates.

    Texts without words are never linked and are kept. Rows with the same id and text are
    deduplicated.
    """
    key = unique_column_name(docs, "doc")

    def find_duplicate_keys() -> DataFrame:
        duplicates = find_similar_documents(docs, n, percent).filter("doc != first_doc")
        return duplicates.select(F.col("doc").alias(key)).distinct()

    duplicate_keys = broadcast_if_small(materialize_with_cleanup(find_duplicate_keys))
    distinct_docs = docs.withColumn(key, document_key()).dropDuplicates([key])
    return distinct_docs.join(duplicate_keys, key, "left_anti").drop(key)


def _build_shingle_sets(
    texts: pa.Array, n: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct shingle tokens in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = words.lengths
    starts = words.offsets[:-1]
    shingles = ngram_hashes(np.pad(hashes, (0, n - 1)), n)
    for short_idx in np.flatnonzero((lengths > 0) & (lengths < n)):
        word_hashes = hashes[starts[short_idx] :][: lengths[short_idx]]
        shingles[starts[short_idx]] = xxh3_64_intdigest(word_hashes)
    counts = np.maximum(lengths - n + 1, lengths > 0)
    tokens = (shingles[concat_ranges(starts, counts)] >> (64 - _HASH_BITS)).view(
        np.int64
    )
    if levels is not None:
        tokens |= (
            levels[tokens >> (_HASH_BITS - _LEVEL_TABLE_BITS)].astype(np.int64)
            << _HASH_BITS
        )
    sorted_tokens = (
        np.sort(tokens[start:end])
        for start, end in pairwise(lengths_to_offsets(counts).tolist())
    )
    return [doc_tokens[find_run_starts(doc_tokens)] for doc_tokens in sorted_tokens]


def _compute_frequency_levels(texts: DataFrame, n: int) -> np.ndarray:
    """Build a fixed-size lookup table of log2 counts for common shingles, indexed by hash.

    Token order does not affect the links, but ordering by frequency keeps boilerplate out of the
    prefixes.
    """

    def count_common_shingles(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            tokens = np.concatenate(_build_shingle_sets(batch["text"], n))
            tokens, counts = np.unique(tokens, return_counts=True)
            is_common = counts >= _MIN_COMMON_COUNT
            slots = tokens[is_common] >> (_HASH_BITS - _LEVEL_TABLE_BITS)
            yield pa.record_batch({"slot": slots, "n": counts[is_common]})

    counts = map_batches(
        texts.select("text"), count_common_shingles, "slot bigint, n bigint"
    )
    level = F.log2(F.sum("n")).cast("tinyint").alias("level")
    slots = counts.groupBy(F.col("slot").cast("int").alias("slot")).agg(level).toArrow()
    levels = np.zeros(1 << _LEVEL_TABLE_BITS, np.uint8)
    levels[slots["slot"].to_numpy()] = np.minimum(
        slots["level"], (1 << (63 - _HASH_BITS)) - 1
    )
    return levels


def _compute_sketches(
    levels: Broadcast, n: int, percent: int, texts: pa.Array
) -> list[pa.Array]:
    """Return the size, digest and prefix of each shingle set.

    The prefix length is the maximum number of tokens a similar set can lack, plus a surplus.
    """
    sets = _build_shingle_sets(texts, n, levels.value)
    sizes = np.array([len(tokens) for tokens in sets])
    prefix_lengths = (
        sizes * (100 - percent) // 100 + sizes * _SURPLUS_PERCENT // 100 + 1
    )
    prefixes = [
        tokens[:length] for tokens, length in zip(sets, prefix_lengths, strict=True)
    ]
    digests = pa.array(map(xxh3_128_digest, sets), pa.binary())
    return [pa.array(sizes, pa.int32()), digests, _sets_to_list_array(prefixes)]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(sets), [len(tokens) for tokens in sets])


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with an id, its first ``doc`` and ``n_copies``."""
    grouped = sketches.filter("size > 0").groupBy("digest", "size")
    return grouped.agg(
        F.min(document_order())["doc"].alias("doc"),
        F.count("*").alias("n_copies"),
        F.first("prefix").alias("prefix"),
    ).withColumn("set_id", F.monotonically_increasing_id())


def _assign_blocking_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Return the blocking keys of each candidate set as ``(set_id, home, is_resident)``.

    A set is indexed under the key where ``is_resident`` is true and only probes its other keys.
    """
    postings = sets.select("set_id", "size", F.explode("prefix").alias("token"))
    shared_tokens = materialize(postings.groupBy("token").count().filter("count > 1"))
    release_shuffles(sets.sparkSession)
    postings = materialize(postings.join(shared_tokens.hint("shuffle_hash"), "token"))

    size = F.col("size").cast("bigint")
    # The overlap must exceed the surplus of the smallest possible match, whose size is
    # ``percent`` % of this set's.
    has_min_overlap = F.count("*") * 100 * 100 > size * percent * _SURPLUS_PERCENT
    rank = F.max(F.struct("count", (-F.col("token")).alias("home"))).alias("rank")
    index_keys = postings.groupBy("set_id", "size").agg(
        rank, has_min_overlap.alias("is_hopeful")
    )
    index_keys = materialize(index_keys.filter("is_hopeful").select("set_id", "rank"))
    keyed_postings = postings.join(broadcast_if_small(index_keys), "set_id")
    size_bounds = keyed_postings.groupBy("token", F.col("rank").alias("host")).agg(
        F.min(size).alias("smallest"), F.max(size).alias("largest")
    )
    size_filter = (size * percent <= F.col("largest") * 100) & (
        F.col("smallest") * percent <= size * 100
    )
    token_matches = keyed_postings.join(materialize(size_bounds), "token").filter(
        (F.col("host") > F.col("rank")) & size_filter
    )
    probe_keys = token_matches.groupBy("set_id", "size", "host").agg(
        has_min_overlap.alias("is_hopeful")
    )
    return index_keys.select(
        "set_id", "rank.home", F.lit(True).alias("is_resident")
    ).union(probe_keys.filter("is_hopeful").select("set_id", "host.home", F.lit(False)))


def _recompute_token_sets(
    texts: DataFrame, sets: DataFrame, assignments: DataFrame, levels: Broadcast, n: int
) -> DataFrame:
    """Recompute full token sets for candidates only, which is far cheaper than storing all sets."""
    candidates = sets.join(assignments.filter("is_resident"), "set_id", "left_semi")
    candidate_docs = broadcast_if_small(
        materialize(candidates.select("doc", "set_id", "size", "n_copies"))
    )
    candidate_texts = texts.join(candidate_docs, "doc").dropDuplicates(["doc"])
    tokenized = with_arrow_columns(
        candidate_texts,
        lambda batch: [
            _sets_to_list_array(_build_shingle_sets(batch, n, levels.value))
        ],
        F.col("text"),
        tokens="array<bigint>",
    )
    return materialize(tokenized.drop("doc", "text"))


def _join_on_blocking_keys(
    sets: DataFrame, assignments: DataFrame, percent: int
) -> DataFrame:
    keyed_sets = sets.join(broadcast_if_small(assignments), "set_id")
    row_weight = F.greatest(F.col("size") / _BLOCK_TOKENS, F.lit(1 / _BLOCK_SETS))
    return cogroup_in_blocks(
        "home",
        JoinSide(keyed_sets.filter("is_resident"), "set_id", row_weight),
        JoinSide(keyed_sets, "set_id", row_weight),
        partial(_link_block, percent),
        "set_id bigint, root bigint, n_links bigint",
    )


def _link_block(percent: int, residents: pa.Table, callers: pa.Table) -> pa.Table:
    """Return the link count and component root of each linked set in this block.

    ``residents`` is the indexed side of the join and ``callers`` is the probe side.
    """
    combined = pa.concat_tables([residents, callers], promote_options="default")
    set_ids, rows, set_indices = np.unique(
        combined["set_id"], return_index=True, return_inverse=True
    )
    sets = split_lists(combined["tokens"].take(rows))
    n_copies = combined["n_copies"].to_numpy()[rows]
    is_probe_only = ~combined["is_resident"].to_numpy()[rows]
    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    indexed, probing = np.split(set_indices, [len(residents)])
    for set_idx, matches in find_similar_sets(sets, indexed, probing, percent):
        # Two indexed sets match twice, once in each direction, so count the pair only once.
        matches = matches[is_probe_only[matches] | (matches > set_idx)]
        n_links[set_idx] += n_copies[matches].sum()
        n_links[matches] += n_copies[set_idx]
        should_merge = np.zeros(len(roots), bool)
        should_merge[roots[matches]] = True
        roots[should_merge[roots]] = roots[set_idx]
    linked = np.flatnonzero(n_links)
    columns = [set_ids[linked], set_ids[roots[linked]], n_links[linked]]
    return pa.table(columns, ["set_id", "root", "n_links"])


def _find_duplicate_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(digest, n_links, first_doc)`` for each set with exact or near-duplicates."""
    edges = (
        links.filter("set_id != root").select("set_id", "root").toDF("source", "target")
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked = sets.join(link_counts.join(components, "set_id"), "set_id", "left").select(
        "digest",
        "doc",
        F.coalesce("component", "set_id").alias("component"),
        (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    first_docs = linked.groupBy("component").agg(
        F.min(document_order())["doc"].alias("first_doc")
    )
    return linked.join(materialize(first_docs), "component").select(
        "digest", "n_links", "first_doc"
    )
