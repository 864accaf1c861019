"""Tests that built-in queries match their reference SQL and native ones need no Python workers."""

from __future__ import annotations

import pytest

from paytide.llm import batches, queries
from paytide.sqlfiles import load_sql
from tests.compare import assert_same_rows, query_duckdb, collect_rows
from tests.llm.corpora import get_sample_dir


@pytest.mark.parametrize(
    ("query", "is_native"),
    [
        (queries.benchmark_contamination, True),
        (queries.rotated_dialogues, True),
        (queries.near_duplicate_groups, False),
        (queries.repeated_passage_removal, False),
    ],
)
def test_query_matches_reference_sql(spark, monkeypatch, query, is_native):
    if is_native:
        monkeypatch.delattr(batches, "prepare_workers")
    expected = query_duckdb(get_sample_dir(), load_sql(f"llm/{query.__name__}"))
    assert_same_rows(collect_rows(query(spark, get_sample_dir())), expected)
