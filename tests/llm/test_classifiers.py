"""Tests for the language and quality classifiers: held-out accuracy and edge-case handling."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paytide.llm.language import (
    count_ngrams,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from paytide.llm.quality import score_quality, train_quality_model
from paytide.llm.queries import language_predictions, quality_scores
from tests.compare import collect_by_key, collect_values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)


def train_test_language_model(spark, rows):
    training_df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    return train_language_model(with_conflicting_columns(training_df))


def labels(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(2)
    return with_conflicting_columns(labels_df)


def test_language_accuracy_on_held_out_documents(spark):
    predictions = collect_by_key(
        language_predictions(spark, get_sample_dir()), "doc_id"
    )
    docs = read_sample_rows("documents")
    held_out = [row for row in docs if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(docs)
    assert {i for i, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.97
    )


def test_ngram_counts_are_independent_of_other_rows_in_batch():
    single = count_ngrams(pa.array(["Abé"]))
    batched = count_ngrams(pa.array(["x", "abÉ", "", "y"]))
    assert np.array_equal(single.buckets, batched.buckets[batched.rows == 1])
    assert np.array_equal(single.counts, batched.counts[batched.rows == 1])


def test_language_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    model = train_test_language_model(
        spark, [("b", "xxx"), ("a", "xxx"), ("c", "yyy"), (None, "zzz")]
    )
    mixed_text = "xxx " * 100_000 + "yyy " * 150_000
    docs_df = documents(spark, [(1, "xxx"), (2, mixed_text), (3, "1 2")], clashing=True)
    predictions = sorted(
        collect_values(
            identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
        )
    )
    assert predictions == [(1, "a", pytest.approx(0.5)), (2, "c", 1), (3, "und", 0)]
    assert collect_values(filter_by_language(docs_df, model), "doc_id", "score") == [
        (2, "mine")
    ]
    assert collect_values(
        filter_by_language(docs_df, model, ["a"], min_score=0.4), "doc_id"
    ) == [1]


@pytest.mark.parametrize("training", [[("a", "abc"), ("b", None)], []])
def test_language_prediction_handles_edge_case_documents(spark, training):
    model = train_test_language_model(spark, training)
    result_df = identify_languages(
        documents(spark, EDGE_CASE_DOCUMENTS, clashing=True), model
    )
    predictions = collect_values(result_df, "doc_id", "text", "lang_pred", "score")
    assert Counter(row[:2] for row in predictions) == Counter(EDGE_CASE_DOCUMENTS)
    for _, text, language, score in predictions:
        is_identifiable = bool(training) and any(map(str.isalpha, text or ""))
        assert (language != "und", 0 < score <= 1) == (is_identifiable, is_identifiable)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_quality_accuracy_on_held_out_documents(spark):
    predictions = collect_by_key(
        quality_scores(spark, get_sample_dir("sf0.1")), "doc_id"
    )
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if predictions[row["doc_id"]]["held_out"]
    ]
    true_labels = np.array([row["quality"] for row in held_out])
    scores = np.array([predictions[row["doc_id"]]["score"] for row in held_out])
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in predictions.values()
    )
    assert (scores[true_labels == 1] >= 0.7).mean() > 0.95
    assert (scores[true_labels == 0] < 0.7).mean() > 0.9
    assert scores.mean() == pytest.approx(true_labels.mean(), abs=0.02)


def test_quality_model_handles_edge_case_labels_and_documents(spark):
    texts = [
        (i, generate_random_text(i, 80).replace(" ", " " if i % 2 else " $$$ "))
        for i in range(100, 160)
    ]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (4, 1),
        (9, 1),
        (9, 1),
        (999, 0),
    ]
    docs_df = documents(spark, texts + EDGE_CASE_DOCUMENTS, clashing=True)
    labels_df = labels(spark, [(i, i % 2) for i in range(100, 150)] + edge_case_labels)
    model = train_quality_model(docs_df, labels_df, max_examples_per_class=20)
    predictions = collect_values(
        score_quality(docs_df, model), "doc_id", "text", "score"
    )
    scores = {text: score for _, text, score in predictions}
    assert Counter(row[:2] for row in predictions) == Counter(
        texts + EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= score == scores[text] <= 1 for _, text, score in predictions)
    assert scores[None] == scores[""]
    assert [round(scores[text]) for _, text in texts[50:]] == [0, 1] * 5


def test_quality_model_fits_class_of_mostly_empty_and_duplicate_texts(spark):
    texts = [""] * 900 + [None] * 900 + [emoji * 2_000 for emoji in "😀😁😂😃😄😅"] * 20
    docs_df = documents(spark, list(enumerate(texts)))
    model = train_quality_model(
        docs_df, labels(spark, [(i, 0) for i in range(len(texts))])
    )
    assert max(collect_values(score_quality(docs_df, model), "score")) < 0.1


def test_quality_score_defaults_to_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    model = train_quality_model(docs_df, labels(spark, []))
    assert set(collect_values(score_quality(docs_df, model), "score")) == {0.5}
    assert score_quality(documents(spark, []), model).collect() == []
