"""Shared helpers for document operators: text sanitization, document keys and sampling."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.sources.files import repartition_if_small

# The data type of the ``document_key`` column.
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_N_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few files to use all cores."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return repartition_if_small(docs, f"{corpus_dir}/documents.parquet", "doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> Column:
    """Return ``doc``, a deterministic key that is non-null even when ``doc_id`` is null."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("doc")


def document_order() -> Column:
    """Return a sort key that orders ``doc`` by id with nulls last, then by text hash."""
    return F.struct(F.isnull("doc.doc_id").alias("is_unnamed"), "doc")


def is_held_out() -> Column:
    """Return whether a document is in the 25% held out from training, or has a null id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS
    return F.coalesce(fold == _HELD_OUT_FOLD, F.lit(True))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"{prefix}_{n}") not in existing_names
    )


def bounded_sample(
    df: DataFrame, sample_size: int, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Sample at most ``sample_size`` of ``n_rows`` rows, taking the smallest key hashes.

    Rows are prefiltered to about twice the sample size, which bounds the total task output
    regardless of the number of tasks.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *keys), 11) / float(
        1 << 53
    )
    fraction = (2 * sample_size + 20) / max(n_rows, 1)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(sample_size)
