"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text; only the per-task sums are shuffled. Scoring
broadcasts the log-probability matrix and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.batches import (
    Batches,
    map_batches,
    find_run_starts,
    split_text_batches,
    with_arrow_columns,
)
from paytide.llm.corpus import unique_column_name, sanitized_text

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
# Limits the matrix that is collected and broadcast to 64 MB.
_MAX_LANGUAGES = 256
# An odd 32-bit multiplier, 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 256 * 1024


class NgramCounts(NamedTuple):
    """A sparse count matrix of texts by hash buckets, sorted by row, with no empty rows."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def count_ngrams(texts: pa.Array) -> NgramCounts:
    """Count the hashed character 1- to 3-grams of each lowercased, space-padded text."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        padding.join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    key_type = np.uint32 if len(texts) < 1 << (32 - _BUCKET_BITS) else np.uint64
    row_keys = np.arange(len(texts), dtype=key_type) << _BUCKET_BITS
    row_keys = np.repeat(row_keys, [len(padding) + len(text) for text in lowercased])

    keys = np.empty((_MAX_NGRAM_LENGTH, len(row_keys)), key_type)
    hashes = np.ones(len(row_keys), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes += code_points[offset : offset + len(row_keys)]
        hashes *= _HASH_MULTIPLIER
        np.bitwise_or(row_keys, hashes >> (32 - _BUCKET_BITS), out=keys[offset])
    cells, counts = np.unique(keys, return_counts=True)
    cells = cells.astype(np.int64)
    return NgramCounts(cells >> _BUCKET_BITS, cells & (_N_BUCKETS - 1), counts)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of n-gram log-probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        rows, buckets, counts = count_ngrams(texts)
        starts = find_run_starts(rows)
        scores = [
            np.add.reduceat(row[buckets] * counts, starts)
            for row in self.log_probabilities
        ]
        scores = np.array(scores) + self.log_priors[:, None]
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(labels),
            posterior * has_letter,
        )


def train_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Train on the ``text`` of every row with a ``lang`` label, including duplicate rows.

    ``smoothing`` is the weight of the background distribution, averaged across languages. It limits
    the penalty for n-grams from another language, so a quotation does not outweigh the surrounding
    text. Returns an empty model if no rows are labelled. Raises ``ValueError`` if there are more
    than 256 languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {_MAX_LANGUAGES} languages")
    languages = tuple(doc_counts)
    n_cells = len(doc_counts) * _N_BUCKETS
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((0, _N_BUCKETS), np.float32))

    def count_partition_ngrams(batches: Batches) -> Batches:
        totals = np.zeros(n_cells, np.int64)
        for batch in split_text_batches(batches, _BATCH_BYTES):
            rows, buckets, counts = count_ngrams(batch["text"])
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            np.add.at(totals, labels[rows] * _N_BUCKETS + buckets, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    partial_counts = map_batches(
        labelled, count_partition_ngrams, "cell bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(total_counts["cell"], total_counts["n"], n_cells).reshape(
        -1, _N_BUCKETS
    )
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (frequencies.mean(axis=0) + 1 / _N_BUCKETS) / 2
    smoothed = (1 - smoothing) * frequencies + smoothing * background
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(languages, np.log(priors), np.log(smoothed, dtype=np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` to every row, including duplicates.

    A text that is null or has no letters gets ``und`` and a score of 0, as does every text if the
    model is empty. Ties are broken by language sort order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        sanitized_text(),
        batch_bytes=_BATCH_BYTES,
        lang_pred="string",
        score="double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Texts that are null, empty or contain no
    letters are dropped. Matching rows are returned unchanged.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def matches_language(texts: pa.Array) -> list[pa.Array]:
        predicted, scores = broadcast_model.value.predict(texts)
        return [
            pc.and_(
                pc.is_in(predicted, pa.array(allowed_languages, pa.string())),
                scores >= min_score,
            )
        ]

    flag_col = unique_column_name(docs, "is_wanted")
    column_types = {flag_col: "boolean"}
    flagged = with_arrow_columns(
        docs,
        matches_language,
        sanitized_text(),
        batch_bytes=_BATCH_BYTES,
        **column_types,
    )
    return flagged.filter(flag_col).drop(flag_col)
