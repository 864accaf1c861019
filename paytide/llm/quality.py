"""A text quality classifier based on Zstandard dictionary compression.

One dictionary is trained on good text and one on bad text. The main feature is the difference
between a text's two compressed sizes, divided by their sum. Logistic calibration on texts held out
from both dictionaries converts it to a probability. The compression ratio is a second feature,
because highly repetitive text compresses equally well with either dictionary.

Training reads a bounded sample of labelled rows. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.batches import with_arrow_columns
from paytide.llm.corpus import bounded_sample, sanitized_text
from paytide.llm.logistic import fit_logistic, sigmoid
from paytide.operators.rows import union_by_name
from paytide.runtime import materialize, short_lived_tables

_BAD, _GOOD = 0, 1
_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 64 * 1024
_SEGMENT_BYTES = 200
_MATCH_BYTES = 8
_EXCERPT_LENGTH = 2_000
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw bytes of the compression dictionary for each class."""

    bad: bytes
    good: bytes

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's normalized size difference (positive = good) and compression ratio."""
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        bad_sizes, good_sizes = (
            np.array([len(compressor.compress(content)) for content in text_bytes])
            for compressor in map(_make_compressor, (self.bad, self.good))
        )
        ratio = good_sizes / np.maximum(good_sizes, list(map(len, text_bytes)))
        return (bad_sizes - good_sizes) / (bad_sizes + good_sizes), ratio


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and their logistic calibration coefficients."""

    dictionaries: CompressionDictionaries
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        return sigmoid(
            _build_features(*self.dictionaries.measure(texts)) @ self.coefficients
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples_per_class: int = 3_000
) -> QualityModel:
    """Train a model on ``labels``, which has ``doc_id`` and a ``quality`` of 0 (bad) or 1 (good).

    Samples at most ``max_examples_per_class`` labelled documents per class. Half train the
    dictionaries and half are used for calibration, reweighted to the original class proportions.
    Multiple labels for an id are resolved by majority vote. Ties, null or invalid labels, and null
    ids are ignored. With no training data, every score is 0.5.
    """
    spark = docs.sparkSession
    votes = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(_BAD, _GOOD)
    )
    vote_shares = (
        votes.groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
        .filter("share != 0.5")
    )
    with short_lived_tables():
        doc_labels = materialize(
            vote_shares.select("doc_id", F.round("share").cast("int").alias("label"))
        )
        class_sizes = {_BAD: 0, _GOOD: 0} | dict(
            doc_labels.groupBy("label").count().collect()
        )
        sampled_labels = union_by_name(
            bounded_sample(
                doc_labels.filter(f"label = {label}"),
                max_examples_per_class,
                n,
                "doc_id",
            )
            for label, n in class_sizes.items()
        )
        examples = docs.select("doc_id", sanitized_text()).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = materialize(
            examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )

        # Split by text hash so duplicates cannot leak from dictionary training into calibration.
        is_train = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
        dictionaries = _build_dictionaries(examples.filter(is_train))
        dictionaries_bc = spark.sparkContext.broadcast(dictionaries)
        features = with_arrow_columns(
            examples.filter(~is_train),
            lambda texts: dictionaries_bc.value.measure(texts),
            F.col("text"),
            difference="double",
            ratio="double",
        )
        holdout = features.drop("text").toArrow().sort_by("doc_id")
    return QualityModel(
        dictionaries,
        _calibrate(holdout, np.array([class_sizes[_BAD], class_sizes[_GOOD]])),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's full text is good.

    Null text is scored as an empty string, and identical texts get identical scores.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs,
        lambda texts: [model_bc.value.score(texts)],
        sanitized_text(),
        score="double",
    )


def _build_dictionaries(examples: DataFrame) -> CompressionDictionaries:
    """Train both dictionaries on one pseudorandom excerpt per text so long texts don't dominate."""
    n_positions = F.greatest(F.length("text") - _EXCERPT_LENGTH + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id"), n_positions) + 1).cast("int")
    excerpt = F.substring("text", start, _EXCERPT_LENGTH).cast("binary")
    rows = sorted(examples.select("doc_id", "label", excerpt).collect())
    samples_by_label = (
        [bytes(text) for _, label, text in rows if label == target]
        for target in (_BAD, _GOOD)
    )
    return CompressionDictionaries(*map(_train_dictionary, samples_by_label))


def _train_dictionary(samples: Sequence[bytes]) -> bytes:
    # Samples below the match length add no information, and too many of them crash the trainer.
    samples = [sample for sample in samples if len(sample) >= _MATCH_BYTES]
    # With too little data to train on, use the samples directly as a raw content dictionary.
    if sum(map(len, samples)) < 2 * _DICTIONARY_BYTES:
        return b"\n".join(samples)[-_DICTIONARY_BYTES:]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        samples,
        k=_SEGMENT_BYTES,
        d=_MATCH_BYTES,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


@lru_cache(maxsize=2)
def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _calibrate(holdout: pa.Table, class_sizes: np.ndarray) -> np.ndarray:
    """Fit Platt scaling coefficients, with stronger label smoothing for smaller samples."""
    labels = holdout["label"].to_numpy()
    n_sampled = np.bincount(labels, minlength=2)[labels]
    targets = (labels * n_sampled + 1) / (n_sampled + 2)
    weights = class_sizes[labels] / max(class_sizes.sum(), 1) * len(labels) / n_sampled
    features = _build_features(
        holdout["difference"].to_numpy(), holdout["ratio"].to_numpy()
    )
    return fit_logistic(features, targets, weights, _L2_PENALTY)


def _build_features(difference: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(difference)), difference, ratio])
