"""Small corpora, all made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc doc_0 DOC_1 row_0 found_0 spans spans_0 is_wanted_0 ids score term position start size "
    "digest shard place label part n_words"
).split()


def generate_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(n_words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "ONE"),
    (6, "  Tabs\tand\nlines, no-break spaces\x00\x1c and É, é, İΣ, 漢字 😀 it's 42 "),
    (7, generate_random_text(7, 30_000)),
    (8, "a" * 20_001 + " " + "ab" * 5_000),
    (9, generate_random_text(9, 60)),
    (9, generate_random_text(9, 60)),
    (9, generate_random_text(10, 60)),
    (None, generate_random_text(9, 60)),
    (None, None),
    (-(2**63), "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|>"),
    (2**63 - 1, "12345 !!!"),
]


def documents(spark, rows, clashing: bool = False):
    """Build a ``(doc_id, text)`` DataFrame, optionally adding columns with conflicting names."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).repartition(2)
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        ),
    )


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()
