"""Row-level DataFrame helpers, including deduplication, upserts and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. Map-side aggregation stops hot keys from skewing the shuffle."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    first_row = F.min(F.struct(*order_by, *other_cols)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, each with one row per key. No rows are deleted.

    Incoming values, including nulls, overwrite existing ones except in the ``keep`` columns.
    """
    value_cols = [column for column in existing.columns if column not in keys]
    old_df = existing.select(*keys, F.struct(*value_cols).alias("old"))
    new_df = incoming.select(*keys, F.struct(*value_cols).alias("new"))

    def merge_column(column: str) -> Column:
        preferred, fallback = map(
            F.col, ("old", "new") if column in keep else ("new", "old")
        )
        return F.when(preferred.isNotNull(), preferred[column]).otherwise(
            fallback[column]
        )

    joined = old_df.join(new_df, list(keys), "full")
    return joined.withColumns(
        {column: merge_column(column) for column in value_cols}
    ).select(*existing.columns)


def with_duplicate_salt(df: DataFrame) -> DataFrame:
    """Add a unique salt, ``copy``, so that a sort can spread duplicate rows across partitions.

    Apply it to a scan, before any shuffle, so that a retried task produces the same values.
    """
    return df.withColumn("copy", F.monotonically_increasing_id())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_once(df: DataFrame, keep: Sequence[str], **columns: Column) -> DataFrame:
    """Select ``keep`` and the expensive ``columns``, evaluating each only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter that uses it,
    which would parse a message repeatedly. Filters are not pushed through a generator.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def shuffle_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` in a single shuffle that several branches of a stream can reuse.

    A stream cannot be cached, and Spark reuses an exchange only if the child plans are identical.
    Each branch therefore selects its columns after the shuffle and may filter only on non-key
    columns.
    """
    value_cols = {name: F.col(name) for name in df.columns if name not in keys}
    shuffled = compute_once(df.repartition(*keys), keys, **value_cols)
    # Without new aliases, the first input of a union keeps the source's aliases in its plan.
    return shuffled.select(*(F.col(name).alias(name) for name in df.columns))


def create_days_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a ``day`` column and one row per distinct date in ``days``."""
    date_strings = F.split(F.lit(",".join(map(str, sorted(set(days))))), ",")
    date_array = F.array_remove(date_strings, "").cast("array<date>")
    return spark.range(1, numPartitions=1).select(F.explode(date_array).alias("day"))


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Fill gaps between dates with rows of nulls. The input must have one row per ``day``."""
    gap_end = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    date_ranges = daily.withColumn("_until", F.coalesce(gap_end, "day"))
    filled = date_ranges.withColumn("_each", F.explode(F.sequence("day", "_until")))
    is_original = F.col("_each") == F.col("day")
    value_cols = [
        F.when(is_original, F.col(name)).alias(name)
        for name in daily.columns
        if name != "day"
    ]
    return filled.select(F.col("_each").alias("day"), *value_cols)


def collect_distinct_days(df: DataFrame, day: Column) -> list[date]:
    """Collect distinct days, oldest first. The list is bounded by the date range, not row count."""
    return sorted(
        row.day for row in df.select(day.alias("day")).dropna().distinct().collect()
    )
