"""Tests that automaton-based passage deduplication matches a naive sliding-window scan."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from paytide.llm import passages
from paytide.llm.passages import find_repeated_passages, remove_repeated_passages
from paytide.llm.queries import repeated_passage_removal
from tests.compare import collect_values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_random_text
from tests.llm.test_jaccard import generate_near_duplicates


def compute_expected_passages(rows, window: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_indices),
            retained_words,
        )
    return Counter(results[row] for row in rows)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [20, 6])
def test_removal_matches_naive_scan_across_blocks(spark, monkeypatch, window):
    monkeypatch.setattr(passages, "_AUTOMATON_WORDS", 1_500)
    monkeypatch.setattr(passages, "_STREAMED_WORDS", 3_000)
    rng = random.Random(window)
    periodic_rows = [
        (30, "p " * 21),
        (31, "p q " * 700),
        (32, "r s t " * 8),
        (33, generate_random_text(7, 2_500)),
    ]
    small_vocab_rows = [
        (i, " ".join(rng.choices("uv", [9, 1], k=60))) for i in range(40, 60)
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + periodic_rows
        + small_vocab_rows
        + generate_near_duplicates(120)
    )
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows, clashing=True), window
    )
    output_rows = collect_values(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    )
    actual = Counter(
        (*row[:3], tuple((row[3] or "").encode().split())) for row in output_rows
    )
    assert actual == compute_expected_passages(rows, window)
    assert {
        (doc_id, text) for doc_id, _, n_removed, text in output_rows if not n_removed
    } <= set(rows)


def test_reports_full_span_for_each_passage_occurrence(spark):
    passage = generate_random_text(1, 55)
    docs_df = documents(
        spark, [(1, f"a {passage} b c {passage} d"), (2, generate_random_text(1, 19))]
    )
    actual = collect_values(
        find_repeated_passages(docs_df), "start", "end", "is_repeat"
    )
    assert sorted(actual) == [(1, 56, False), (58, 113, True)]


def test_query_hashes_null_and_blank_text_as_empty_string(spark, tmp_path):
    documents(spark, EDGE_CASE_DOCUMENTS[:3]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_values(
        repeated_passage_removal(spark, str(tmp_path)), "n_words", "kept_sha256"
    )
    assert actual == [(0, sha256().hexdigest())] * 3


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
