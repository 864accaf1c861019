"""Tests for detecting exact and near matches of benchmark text with the positional index."""

from __future__ import annotations

from collections import Counter

import pytest

from paytide.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import collect_values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_random_text

BENCHMARK_TEXT = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT),
    (10, "K, l!"),
    (None, "zz"),
    (4, None),
    (5, "..."),
    (6, "É x x"),
]


def benchmark(spark, rows):
    return documents(spark, rows, clashing=True).withColumnRenamed("doc_id", "item_id")


@pytest.mark.usefixtures("as_if_large")
def test_reports_hit_counts_matched_items_and_near_matches(spark):
    cases = {
        "m A-B_c d e f g h i j m": (12, 10, ["9"], []),
        f"{BENCHMARK_TEXT} m {BENCHMARK_TEXT}": (25, 24, ["10", "9"], []),
        "a b c d e f g h i": (9, 0, [], []),
        "a b c d e m f g h i j": (11, 0, [], ["9"]),
        "a b c d e m m f g h i j": (12, 0, [], []),
        "zz zzz": (2, 1, [], []),
        "É x x x é x x": (7, 3, ["6"], []),
        "": (0, 0, [], []),
        None: (0, 0, [], []),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "k l")]
    result_df = find_contamination(
        documents(spark, rows, True), benchmark(spark, BENCHMARK_ITEMS), slop=1
    )
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "near_item_ids",
        "contaminated",
    )
    expected = [
        (i, *result, result[1] > 0) for i, result in enumerate(cases.values())
    ] * 2
    expected.append((None, 2, 2, ["10"], [], True))
    assert sorted(collect_values(result_df, *columns), key=repr) == sorted(
        expected, key=repr
    )


def test_drops_only_contaminated_rows_including_match_at_end_of_long_text(spark):
    leaked_texts = [generate_random_text(7, 30_000), generate_random_text(10, 60)]
    benchmark_df = benchmark(
        spark,
        [(i, " ".join(text.split()[-10:])) for i, text in enumerate(leaked_texts)],
    )
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(collect_values(clean_df, "doc_id", "text")) == Counter(
        row for row in EDGE_CASE_DOCUMENTS if row[1] not in leaked_texts
    )


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_TEXT)]), benchmark(spark, [])
    )
    assert collect_values(result_df, "n_words", "contaminated") == [(12, False)]
