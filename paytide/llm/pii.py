"""Detect and redact PII using weak supervision, without hand-labeled examples.

Four strict patterns produce *base* spans, which are always accepted. Loose patterns produce
candidates, which regex, gazetteer and context labelers vote on. Votes are aggregated over the
corpus, expectation-maximization estimates each labeler's reliability, and the resulting soft labels
train a span classifier that also uses shape and context features. Inference requires no shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paytide.llm import pii_spans
from paytide.llm.batches import with_arrow_columns
from paytide.llm.corpus import (
    bounded_sample,
    document_key,
    unique_column_name,
    sanitized_text,
)
from paytide.llm.label_model import estimate_reliabilities, compute_posterior
from paytide.llm.logistic import fit_logistic
from paytide.llm.pii_labelers import DEFAULT_LABELERS, Labeler
from paytide.operators.rows import compute_once
from paytide.runtime import materialize, short_lived_tables

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_CONTEXT_FIELDS = {"value": pa.string(), "before": pa.string(), "after": pa.string()}
_CANDIDATE_FIELDS = (
    _SPAN_FIELDS | _CONTEXT_FIELDS | {"is_valid": pa.bool_(), "is_new": pa.bool_()}
)
_FINDINGS_TYPE = pa.struct(
    {
        "base": pa.list_(pa.struct(_SPAN_FIELDS)),
        "candidates": pa.list_(pa.struct(_CANDIDATE_FIELDS)),
    }
)

_N_FEATURE_BUCKETS = 256
# The soft label of a candidate on which every labeler abstains.
_NO_VOTE_PROBABILITY = 0.2
_L2_PENALTY = 2.0
# Sample weight of the synthetic examples that act as a prior for votes that are rare in the corpus.
_LONE_VOTE_WEIGHT = 50


@dataclass(frozen=True)
class SpanModel:
    """The labelers, their estimated reliabilities, and the span classifier's coefficients."""

    labelers: Mapping[str, Labeler]
    reliabilities: Mapping[str, float]
    intercept: float
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    def score(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        vote_weight_pairs = zip(
            _apply_labelers(candidate, self.labelers),
            self.vote_weights.tolist(),
            strict=True,
        )
        feature_weights = F.from_json(
            F.lit(str(self.trait_weights.tolist())), "array<double>"
        )
        terms = [vote * weight for vote, weight in vote_weight_pairs]
        terms += [
            F.get(feature_weights, bucket) for bucket in _hash_features(candidate)
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def train_span_model(
    docs: DataFrame,
    labelers: Mapping[str, Labeler] = DEFAULT_LABELERS,
    max_examples: int = 5_000,
) -> SpanModel:
    """Estimate reliabilities from all candidates and fit the classifier on up to ``max_examples``.

    Estimation collects only the distinct vote patterns, at most ``3 ** n`` for ``n`` labelers. A
    labeler with no evidence, such as on an empty corpus, defaults to moderate reliability.
    """
    findings_df = _with_findings(docs.select(document_key(), "text"), "found")
    candidate = F.col("candidate")
    n_labelers = len(labelers)
    candidates_df = findings_df.select(
        "doc", F.explode_outer("found.candidates").alias("candidate")
    ).dropna()
    candidates_df = candidates_df.select(
        F.xxhash64("doc", "candidate.start", "candidate.kind").alias("span_id"),
        F.array(*_apply_labelers(candidate, labelers)).alias("votes"),
        F.array(*_hash_features(candidate)).alias("traits"),
    )
    with short_lived_tables():
        candidates_df = materialize(candidates_df)
        pattern_counts = sorted(candidates_df.groupBy("votes").count().collect())
        counts = np.array([row["count"] for row in pattern_counts])
        examples = bounded_sample(
            candidates_df, max_examples, int(counts.sum()), "span_id"
        ).collect()

    vote_patterns = np.array([row.votes for row in pattern_counts]).reshape(
        -1, n_labelers
    )
    reliabilities = estimate_reliabilities(vote_patterns, counts)
    intercept, *weights = np.split(
        _fit_classifier(examples, reliabilities), [1, 1 + n_labelers]
    )
    reliability_by_labeler = dict(zip(labelers, reliabilities.tolist(), strict=True))
    return SpanModel(labelers, reliability_by_labeler, intercept.item(), *weights)


def find_personal_data(
    docs: DataFrame, model: SpanModel, min_score: float = 0.6
) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end, score, is_base)``, sorted by start, then kind.

    Offsets are in code points and ends are exclusive. Base spans score 1; a candidate is included
    if it scores at least ``min_score`` and is not fully covered by base spans. Spans may overlap.
    Null or empty text has no spans, and duplicate rows get identical results.
    """
    findings_col = unique_column_name(docs, "found")
    base_spans = F.transform(
        F.col(findings_col)["base"],
        lambda span: _build_span_struct(span, F.lit(1.0), is_base=True),
    )
    new_candidates = F.filter(
        F.col(findings_col)["candidates"], lambda candidate: candidate["is_new"]
    )
    scored_spans = F.transform(
        new_candidates,
        lambda span: _build_span_struct(span, model.score(span), is_base=False),
    )
    spans = F.concat(
        base_spans, F.filter(scored_spans, lambda span: span["score"] >= min_score)
    )

    def add_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(pii_spans.KINDS)), span["kind"])
        return F.struct(span["start"], kind_rank, span.alias("span"))

    sorted_spans = F.sort_array(F.transform(spans, add_sort_key))["span"]
    return (
        _with_findings(docs, findings_col)
        .withColumn("spans", sorted_spans)
        .drop(findings_col)
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, min_score: float = 0.6
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. All rows are
    preserved; nulls and texts without PII are unchanged.
    """
    row_col = unique_column_name(docs, "row")
    spans_df = find_personal_data(
        docs.select(F.struct("*").alias(row_col), "text"), model, min_score
    )
    # UTF-32 is fixed-width, so substrings can be sliced by offset without scanning from the start.
    utf32_text = F.when(F.size("spans") > 0, F.encode(sanitized_text(), "UTF-32"))
    spans_df = compute_once(spans_df, [row_col, "text", "spans"], wide=utf32_text)
    redacted_row = F.col(row_col).withField(
        "text", F.coalesce(_redact_spans(F.col("wide")), "text")
    )
    return spans_df.select(redacted_row.alias(row_col)).select(f"{row_col}.*")


def _fit_classifier(examples: list[Row], reliabilities: np.ndarray) -> np.ndarray:
    """Fit the intercept, vote and hashed feature coefficients to the votes' soft labels.

    Each example is duplicated with its votes masked, so the classifier learns to fall back on the
    hashed features when all labelers abstain.
    """
    n_labelers = len(reliabilities)
    synthetic_votes = np.vstack([sign * np.eye(n_labelers) for sign in (1, 0, -1)])
    votes = np.vstack([*(example.votes for example in examples * 2), synthetic_votes])
    targets = np.where(
        votes.any(axis=1), compute_posterior(votes, reliabilities), _NO_VOTE_PROBABILITY
    )
    votes[: len(examples)] = 0
    hashed_features = np.zeros((len(votes), _N_FEATURE_BUCKETS))
    for row, example in enumerate(examples * 2):
        np.add.at(hashed_features[row], example.traits, 1)
    sample_weights = np.repeat(
        [1, _LONE_VOTE_WEIGHT], [2 * len(examples), len(synthetic_votes)]
    )
    features = np.column_stack([np.ones(len(votes)), votes, hashed_features])
    return fit_logistic(features, targets, sample_weights, _L2_PENALTY)


def _with_findings(docs: DataFrame, output_col: str) -> DataFrame:
    output_types = {output_col: from_arrow_type(_FINDINGS_TYPE).simpleString()}
    return with_arrow_columns(docs, _scan, sanitized_text(), **output_types)


def _scan(texts: pa.Array) -> list[pa.Array]:
    prefilter_patterns = (
        pii_spans.DIGIT_PATTERN,
        pii_spans.AT_SIGN_PATTERN,
        pii_spans.NAME_PATTERN,
    )
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in prefilter_patterns
    )
    findings = []
    for text, has_digit, has_at_sign, has_name in zip(
        texts.to_pylist(), *prefilter_masks, strict=True
    ):
        base_spans = pii_spans.find_base_spans(text) if has_digit or has_at_sign else []
        candidates = pii_spans.candidates(
            text, base_spans, has_digit, has_at_sign, has_name
        )
        findings.append((base_spans, list(candidates)))
    return [pa.array(findings, _FINDINGS_TYPE)]


def _apply_labelers(candidate: Column, labelers: Mapping[str, Labeler]) -> list[Column]:
    return [F.zeroifnull(labeler(candidate)) for labeler in labelers.values()]


def _hash_features(candidate: Column) -> list[Column]:
    """Hash a candidate's kind, shape, length and adjacent words into feature bucket indices."""
    shape = candidate["value"]
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\d+", "9")):
        shape = F.regexp_replace(shape, pattern, symbol)
    features = {
        "kind": F.lit(""),
        "shape": F.left(shape, F.lit(8)),
        "length": F.floor(2 * F.log2(F.length(candidate["value"]))),
        "previous": F.lower(F.regexp_extract(candidate["before"], r"(?U)(\w+)\W*$", 1)),
        "next": F.lower(F.regexp_extract(candidate["after"], r"(?U)\w+", 0)),
    }
    hashes = (
        F.hash(candidate["kind"], F.lit(name), feature)
        for name, feature in features.items()
    )
    return [F.pmod(value, F.lit(_N_FEATURE_BUCKETS)) for value in hashes]


def _build_span_struct(span: Column, score: Column, is_base: bool) -> Column:
    span_fields = (span[name].alias(name) for name in _SPAN_FIELDS)
    return F.struct(*span_fields, score.alias("score"), F.lit(is_base).alias("is_base"))


def _redact_spans(utf32_text: Column) -> Column:
    """Decode UTF-32 text, replacing its ``spans`` with placeholders. Null input returns null."""

    def decode_slice(start: Column, end: Column) -> Column:
        # Decoding strips one leading byte-order mark, so prepend one to preserve any in the text.
        content = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

    def merge_span(acc: Column, span: Column) -> Column:
        offset, redacted = acc["done"], acc["pieces"]
        segment = F.concat(
            decode_slice(offset, span["start"]),
            F.lit("["),
            F.upper(span["kind"]),
            F.lit("]"),
        )
        redacted = F.when(
            span["start"] >= offset, F.concat(redacted, segment)
        ).otherwise(redacted)
        return F.struct(
            F.greatest(offset, span["end"]).alias("done"), redacted.alias("pieces")
        )

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(
            acc["pieces"],
            decode_slice(acc["done"], F.shiftright(F.length(utf32_text), 2)),
        )

    initial_value = F.struct(F.lit(0).alias("done"), F.lit("").alias("pieces"))
    return F.aggregate("spans", initial_value, merge_span, append_remaining_text)
