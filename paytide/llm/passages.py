"""Find and remove repeated passages with sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words, and a passage is a run of repeated windows that
always occur together. Every repeated window is detected, regardless of its offset:

1. A window's *anchor* is the minimum hash of its shorter n-grams (a minimizer), so equal windows
   have equal anchors, and adjacent windows usually share one. Only anchors are counted corpus-wide.
2. Text ranges with a repeated anchor are extracted as *excerpts*. The shard key is derived from one
   document containing the anchor, so all occurrences of a window land in the same shard.
3. The windows in the excerpts are counted to confirm which passages are repeated.
4. Each shard's passages are compiled into an automaton that scans the shard's excerpts. This
   matches every occurrence on exact words rather than hashes. Large shards are split into blocks.

Scanning every document against every shard would cost O(corpus size * number of shards).
"""

from __future__ import annotations

import re
from array import array
from functools import partial
from itertools import chain, compress, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.llm.batches import (
    Batches,
    list_lengths,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_text_batches,
    with_arrow_columns,
)
from paytide.llm.blocks import JoinSide, cogroup_in_blocks
from paytide.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_order,
    document_key,
    unique_column_name,
    sanitized_text,
)
from paytide.llm.words import Words, ngram_hashes
from paytide.runtime import materialize, materialize_with_cleanup, release_shuffles

# Anchor n-gram size as a fraction of the window. Shorter n-grams produce fewer anchors, but more
# chance matches.
_ANCHOR_FRACTION = 0.4
_ANCHORS_PER_SHARD = 500
# Maximum windows per excerpt. A window's ``place`` is its excerpt's ``place`` plus its offset.
_EXCERPT_WINDOWS = 1024
# Maximum words per automaton, and per block of excerpts scanned against it.
_AUTOMATON_WORDS = 200_000
_STREAMED_WORDS = 100_000
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


def find_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return all occurrences of repeated passages of at least ``window`` words.

    The output has ``passage_id``, the document key ``doc``, the word offsets ``start`` and ``end``
    (exclusive), and ``is_repeat``: whether the passage also starts earlier in the same document or
    in one with a smaller id. Words are split on ASCII whitespace and compared exactly. Rows with
    the same id and text count as one document, whose occurrences may be listed more than once.
    """
    return _find_occurrences(docs, window, fuse=False)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, keep_layout: bool = True
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that has an earlier occurrence.

    Duplicates are detected on the original input. With ``keep_layout``, only the word and its
    trailing whitespace are removed; otherwise the remaining words are joined by single spaces. Adds
    ``n_words`` (before removal) and ``n_removed``. All rows are preserved: null text has zero
    words, and rows with the same id and text get the same result.
    """
    key_col = unique_column_name(docs, "doc")
    spans_col = unique_column_name(docs, "spans")

    def aggregate_spans_by_doc() -> DataFrame:
        repeats_by_doc = (
            _find_occurrences(docs, window, fuse=True)
            .filter("is_repeat")
            .groupBy("doc")
        )
        return repeats_by_doc.agg(F.collect_set(F.struct("start", "end"))).toDF(
            key_col, spans_col
        )

    joined_df = docs.join(
        materialize_with_cleanup(aggregate_spans_by_doc),
        document_key() == F.col(key_col),
        "left",
    )
    release_shuffles(docs.sparkSession)
    return with_arrow_columns(
        joined_df,
        partial(_remove_spans, keep_layout),
        F.make_valid_utf8(F.col("text").cast("string")),
        F.col(spans_col),
        text="string",
        n_words="bigint",
        n_removed="bigint",
    ).drop(key_col, spans_col)


def _find_occurrences(docs: DataFrame, window: int, fuse: bool) -> DataFrame:
    texts = docs.select(document_key(), sanitized_text())
    excerpts = materialize(_extract_candidate_excerpts(texts, window))
    release_shuffles(docs.sparkSession)
    passages = materialize(_find_confirmed_passages(excerpts, window))
    release_shuffles(docs.sparkSession)
    occurrences_df = cogroup_in_blocks(
        "shard",
        JoinSide(passages, "passage_id", F.col("n_words") / _AUTOMATON_WORDS),
        JoinSide(excerpts, "place", F.col("n_words") / _STREAMED_WORDS),
        partial(_locate_passages, fuse),
        f"passage_id bigint, doc {DOCUMENT_KEY_TYPE}, start bigint, end bigint, is_repeat boolean",
    )
    occurrences_df = materialize(occurrences_df)
    # Only a passage's first occurrence in each excerpt block needs ranking; the rest are repeats.
    passage_window_spec = Window.partitionBy("passage_id").orderBy(
        document_order(), "start"
    )
    first_in_block_df = occurrences_df.filter("NOT is_repeat")
    repeats_df = occurrences_df.filter("is_repeat")
    return first_in_block_df.withColumn(
        "is_repeat", F.rank().over(passage_window_spec) > 1
    ).union(repeats_df)


def _extract_candidate_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(shard, doc, start, n_words, text, place)`` for potentially repeated text ranges."""
    joined_df = texts.join(
        materialize_with_cleanup(lambda: _find_candidate_ranges(texts, window)), "doc"
    )
    release_shuffles(texts.sparkSession)

    schema = (
        f"shard int, doc {DOCUMENT_KEY_TYPE}, start bigint, n_words bigint, text string"
    )
    excerpts = map_batches(joined_df, partial(_split_into_excerpts, window), schema)
    # Co-locate duplicates so they compress well and are pre-aggregated before being shuffled.
    rebalanced_df = excerpts.hint("rebalance", "shard").sortWithinPartitions("shard")
    return rebalanced_df.withColumn(
        "place", F.monotonically_increasing_id() * _EXCERPT_WINDOWS
    )


def _find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the window ranges with repeated anchors, and their shards, grouped by ``doc``."""
    schema = "anchor bigint, doc_id bigint, text_hash bigint, start int, n_windows int, n_seen int"
    anchors_df = materialize(map_batches(texts, partial(_find_anchors, window), schema))
    anchor_counts_df = anchors_df.groupBy("anchor").agg(
        F.sum("n_seen").alias("n_seen"), F.min(F.hash("text_hash")).alias("owner")
    )
    repeated_anchors_df = materialize(
        anchor_counts_df.filter("n_seen > 1").drop("n_seen")
    )
    release_shuffles(texts.sparkSession)
    n_shards = repeated_anchors_df.count() // _ANCHORS_PER_SHARD + 1
    shards_df = repeated_anchors_df.select(
        "anchor", F.pmod("owner", F.lit(n_shards)).cast("int").alias("shard")
    )
    ranges = F.sort_array(F.collect_set(F.struct("start", "n_windows", "shard")))
    return (
        anchors_df.join(shards_df.hint("shuffle_hash"), "anchor")
        .groupBy(F.struct("doc_id", "text_hash").alias("doc"))
        .agg(ranges.alias("stretches"))
    )


def _find_anchors(window: int, batches: Batches) -> Batches:
    """Emit one row per run of windows sharing an anchor, with the anchor's count in that run."""
    ngram_size = max(round(window * _ANCHOR_FRACTION), 1)
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"])
        hashes = ngram_hashes(words.hashes(), ngram_size).view(np.int64)
        rows, window_starts = words.windows(window)
        anchors = _sliding_minima(hashes, window - ngram_size + 1)[window_starts]
        run_starts = find_run_starts(anchors, rows)
        is_new_occurrence = hashes[window_starts + window - ngram_size] == anchors
        is_new_occurrence[run_starts] = True
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": batch["doc"].field("doc_id").take(rows[run_starts]),
                "text_hash": batch["doc"].field("text_hash").take(rows[run_starts]),
                "start": (
                    window_starts[run_starts] - words.offsets[rows[run_starts]]
                ).astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(rows)).astype(np.int32),
                "n_seen": np.add.reduceat(
                    is_new_occurrence, run_starts, dtype=np.int32
                ),
            }
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_excerpts(window: int, batches: Batches) -> Batches:
    """Merge adjacent ranges in the same shard and split their text into excerpts."""
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"])
        rows, starts, counts, shards = _flatten_struct_lists(batch["stretches"])
        n_skipped = starts - (np.cumsum(counts) - counts)
        run_starts = find_run_starts(rows, shards, n_skipped)
        n_windows = np.add.reduceat(counts, run_starts, dtype=np.int64)

        n_excerpts = -(-n_windows // _EXCERPT_WINDOWS)
        offsets = (
            concat_ranges(np.zeros_like(run_starts), n_excerpts) * _EXCERPT_WINDOWS
        )
        run_starts = np.repeat(run_starts, n_excerpts)
        n_windows = np.repeat(n_windows, n_excerpts)
        excerpt_starts = starts[run_starts] + offsets
        n_words = np.minimum(n_windows - offsets, _EXCERPT_WINDOWS) + window - 1
        yield pa.record_batch(
            {
                "shard": shards[run_starts],
                "doc": batch["doc"].take(rows[run_starts]),
                "start": excerpt_starts,
                "n_words": n_words,
                "text": words.phrases(
                    words.offsets[rows[run_starts]] + excerpt_starts, n_words
                ),
            }
        )


def _find_confirmed_passages(excerpts: DataFrame, window: int) -> DataFrame:
    """Merge repeated windows into passages, returning ``(shard, passage_id, n_words, text)``.

    Each repeated window belongs to exactly one passage.
    """
    schema = "shard int, hash bigint, n bigint, place bigint, before bigint"
    partial_counts_df = map_batches(
        excerpts.drop("doc"), partial(_count_windows, window), schema
    )
    has_same_prev_word = (F.min("before") == F.max("before")) & (F.min("before") != 0)
    window_counts_df = partial_counts_df.groupBy("shard", "hash").agg(
        F.sum("n").alias("n"),
        F.min("place").alias("at"),
        has_same_prev_word.alias("is_bound"),
    )
    repeated_windows_df = window_counts_df.filter("n > 1").withColumn(
        "place", F.col("at") - F.col("at") % _EXCERPT_WINDOWS
    )
    # If a window is always preceded by the same word and has the same count as the window starting
    # at that word, the two always co-occur and belong to the same passage.
    window_spec = Window.partitionBy("place").orderBy("at")
    continues_run = (F.lag("at").over(window_spec) == F.col("at") - 1) & (
        F.lag("n").over(window_spec) == F.col("n")
    )
    passage_start = F.when(F.col("is_bound") & continues_run, None).otherwise(
        F.col("at")
    )
    passage_windows_df = repeated_windows_df.withColumn(
        "opening", passage_start
    ).withColumn(
        "passage_id",
        F.max("opening").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    runs_df = passage_windows_df.groupBy("place", "passage_id").agg(
        (F.count("*") + window - 1).alias("n_words")
    )
    runs_agg = F.collect_list(F.struct("passage_id", "n_words")).alias("runs")
    source_excerpts_df = excerpts.drop("doc").join(
        runs_df.groupBy("place").agg(runs_agg), "place"
    )
    schema = "shard int, passage_id bigint, n_words bigint, text string"
    return map_batches(source_excerpts_df, _extract_passages, schema)


def _count_windows(window: int, batches: Batches) -> Batches:
    """Emit the count, first position and preceding word of each distinct window in a batch.

    ``before`` is the preceding word's hash, or 0 if it varies or the window starts an excerpt.
    """
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"])
        word_hashes, (rows, window_starts) = words.hashes(), words.windows(window)
        hashes = ngram_hashes(word_hashes, window).view(np.int64)[window_starts]
        order = np.argsort(hashes)
        hashes = hashes[order]
        rows = rows[order]
        window_starts = window_starts[order]
        offsets = window_starts - words.offsets[rows]
        shards = batch["shard"].to_numpy()[rows]
        prev_hashes = word_hashes.view(np.int64)[window_starts - 1] * (offsets > 0)
        run_starts = find_run_starts(hashes, shards)
        has_same_prev_word = np.minimum.reduceat(
            prev_hashes, run_starts
        ) == np.maximum.reduceat(prev_hashes, run_starts)
        yield pa.record_batch(
            {
                "shard": shards[run_starts],
                "hash": hashes[run_starts],
                "n": np.diff(run_starts, append=len(hashes)),
                "place": np.minimum.reduceat(
                    batch["place"].to_numpy()[rows] + offsets, run_starts
                ),
                "before": prev_hashes[run_starts] * has_same_prev_word,
            }
        )


def _extract_passages(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"])
        rows, passage_ids, n_words = _flatten_struct_lists(batch["runs"])
        passage_starts = words.offsets[rows] + passage_ids % _EXCERPT_WINDOWS
        yield pa.record_batch(
            {
                "shard": batch["shard"].take(rows),
                "passage_id": passage_ids,
                "n_words": n_words,
                "text": words.phrases(passage_starts, n_words),
            }
        )


def _locate_passages(fuse: bool, passages: pa.Table, excerpts: pa.Table) -> pa.Table:
    """Find passages in excerpts, flagging all but the first occurrence of each as repeats.

    With ``fuse``, overlapping repeats are merged into one span with the first one's passage id.
    """
    rows, ends, passage_indices = _match_passages(passages["text"], excerpts["text"])
    doc_ids, text_hashes = excerpts["doc"].combine_chunks().flatten()
    doc_keys = np.column_stack([doc_ids.is_null(), doc_ids.fill_null(0), text_hashes])
    doc_ranks = np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel()
    # Pack the document rank and word offset into one sort key; duplicate rows get the same key.
    ends = ends + ((doc_ranks << 32) + excerpts["start"].to_numpy())[rows]
    order = np.lexsort((ends, passage_indices))
    order = order[find_run_starts(ends[order], passage_indices[order])]
    rows = rows[order]
    ends = ends[order]
    passage_indices = passage_indices[order]
    starts = ends - passages["n_words"].to_numpy()[passage_indices]
    is_repeat = np.diff(passage_indices, prepend=-1) == 0
    output_indices = np.arange(len(rows))
    if fuse and is_repeat.any():
        repeat_indices = output_indices[is_repeat][np.argsort(starts[is_repeat])]
        running_max_end = np.maximum.accumulate(ends[repeat_indices])
        run_starts = np.flatnonzero(
            np.append(True, starts[repeat_indices[1:]] > running_max_end[:-1])
        )
        ends[repeat_indices[run_starts]] = np.maximum.reduceat(
            running_max_end, run_starts
        )
        output_indices = np.concatenate(
            [output_indices[~is_repeat], repeat_indices[run_starts]]
        )
    return pa.table(
        {
            "passage_id": passages["passage_id"].to_numpy()[
                passage_indices[output_indices]
            ],
            "doc": excerpts["doc"].take(rows[output_indices]),
            "start": starts[output_indices] & 0xFFFFFFFF,
            "end": ends[output_indices] & 0xFFFFFFFF,
            "is_repeat": is_repeat[output_indices],
        }
    )


def _match_passages(
    passages: pa.ChunkedArray, excerpts: pa.ChunkedArray
) -> list[np.ndarray]:
    """Run Aho-Corasick and return each match's excerpt index, end offset and passage index."""
    matches, match_offsets = array("q"), [0]
    if len(passages) and len(excerpts):
        encoded_texts = _encode_words(
            pa.concat_arrays(passages.chunks + excerpts.chunks)
        )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_index, passage in enumerate(encoded_texts[: len(passages)]):
            automaton.add_word(passage, passage_index)
        automaton.make_automaton()
        for excerpt in encoded_texts[len(passages) :]:
            matches.extend(chain.from_iterable(automaton.iter(excerpt)))
            match_offsets.append(len(matches) // 2)
    last_symbol_indices, passage_indices = np.array(matches, np.int64).reshape(-1, 2).T
    return [
        np.repeat(np.arange(len(match_offsets) - 1), np.diff(match_offsets)),
        last_symbol_indices // 3 + 1,
        passage_indices,
    ]


def _encode_words(texts: pa.Array) -> list[str]:
    """Encode each word as three code points, of which only the first is above 64.

    This aligns matches to word boundaries and keeps the automaton's state count and fan-out low,
    regardless of word length or vocabulary size.
    """
    words = Words.of(texts)
    codes = words.codes.astype(np.uint32)
    symbols = np.column_stack(
        [65 + (codes >> 12), 1 + (codes >> 6 & 63), 1 + (codes & 63)]
    )
    encoded = symbols.tobytes().decode("utf-32-le")
    return [
        encoded[3 * start : 3 * end] for start, end in pairwise(words.offsets.tolist())
    ]


def _remove_spans(
    keep_layout: bool, texts: pa.Array, spans: pa.Array
) -> list[pa.Array]:
    contents = texts.cast(pa.large_binary()).to_pylist()
    n_words = []
    n_removed = []
    _, starts, ends = _flatten_struct_lists(spans)
    for row, (list_start, list_end) in enumerate(
        pairwise(lengths_to_offsets(list_lengths(spans)).tolist())
    ):
        content = contents[row] or b""
        has_spans = list_start < list_end
        retained_words = words = (
            _WORD_WITH_SPACE_PATTERN.findall(content)
            if keep_layout and has_spans
            else content.split()
        )
        if has_spans:
            start_counts = np.bincount(
                starts[list_start:list_end], minlength=len(words) + 1
            )
            end_counts = np.bincount(
                ends[list_start:list_end], minlength=len(words) + 1
            )
            retained_words = list(
                compress(words, (np.cumsum(start_counts - end_counts) == 0).tolist())
            )
        if not keep_layout:
            contents[row] = b" ".join(retained_words)
        elif has_spans:
            contents[row] = content[: len(content) - len(content.lstrip())] + b"".join(
                retained_words
            )
        n_words.append(len(words))
        n_removed.append(len(words) - len(retained_words))
    return [pa.array(contents, pa.string()), pa.array(n_words), pa.array(n_removed)]


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    rows = np.repeat(np.arange(len(lists)), list_lengths(lists))
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]
