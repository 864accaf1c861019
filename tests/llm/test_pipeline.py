"""Tests for each corpus pipeline stage, applied to the output of the previous stage."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from paytide.runtime import materialize
from tests.compare import collect_values
from tests.llm.corpora import documents, generate_random_text
from tests.llm.test_bpe import round_trip_with_reference_tokenizer


def create_parquet_corpus(spark, data_dir, rows):
    benchmark_df = documents(
        spark, [(1, generate_random_text(50, 12))]
    ).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    metadata_columns = {
        "lang": F.when(F.col("doc_id") != 1, "en"),
        "n_chars": F.length("text"),
    }
    docs_df = documents(spark, rows, clashing=True).withColumns(metadata_columns)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_filters_or_transforms_only_expected_rows(spark, tmp_path):
    clean = [
        (1, generate_random_text(1, 20_000)),
        (2, generate_random_text(2, 100)),
        (2, generate_random_text(3, 100)),
        (None, generate_random_text(4, 100)),
    ]
    low_quality = [(10, None), (11, ""), (12, "1 2 3")]
    duplicates = [
        clean[1],
        (20, generate_random_text(2, 100)),
        (21, generate_random_text(3, 99)),
        (None, generate_random_text(2, 100)),
    ]
    contaminated = [
        (30, f"{generate_random_text(30, 40)} {generate_random_text(50, 10)}")
    ]
    # The email address is synthetic.
    with_pii = [(40, "ask me@example.org")]
    redacted = [(40, "ask [EMAIL]")]
    docs_df = create_parquet_corpus(
        spark, tmp_path, clean + low_quality + duplicates + contaminated + with_pii
    )
    expected_dtypes = docs_df.dtypes
    remaining_by_stage = [
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        redacted,
    ]

    for (_, stage), remaining_rows in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        assert Counter(
            collect_values(docs_df, "doc_id", "text", "n_chars", "spans")
        ) == Counter(
            (doc_id, text, len(text), "mine") for doc_id, text in clean + remaining_rows
        )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert sorted(collect_values(encoded_df, "doc_id", "ids"), key=repr) == sorted(
        (
            (doc_id, round_trip_with_reference_tokenizer(text)[0])
            for doc_id, text in clean + redacted
        ),
        key=repr,
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_parquet_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
