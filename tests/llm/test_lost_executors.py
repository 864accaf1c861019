"""Tests that operator results are unaffected by executor loss between any two steps."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from paytide.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import get_sample_dir
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.embedding_neighbours,
        queries.personal_data_spans,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.rotated_dialogues,
        queries.near_duplicate_groups,
        queries.repeated_passage_removal,
        queries.byte_pair_round_trip,
        queries.language_predictions,
    ],
)
def test_result_is_unchanged_after_losing_all_shuffle_files(spark, monkeypatch, query):
    data_dir = get_sample_dir("sf0.001")
    original_write = DataFrameWriter.parquet
    expected = collect_rows(query(spark, data_dir))
    assert expected

    def write_after_executor_loss(writer, *args, **options):
        simulate_executor_loss(spark)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = query(spark, data_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(collect_rows(result_df), expected)
