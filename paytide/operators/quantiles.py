"""Exact order statistics of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.operators.joins import join_lookup
from paytide.runtime import materialize

# Maps a group's size to a 1-based position in its sorted values.
PositionFn = Callable[[Column], Column]


def percentile_position(percent: int) -> PositionFn:
    """Return the nearest-rank position function for a percentile: ``ceil(n * percent / 100)``."""
    return lambda n: F.ceil(n.cast("decimal(20,0)") * percent / 100).cast("bigint")


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    """Return each group's ``size`` and integer ``value`` at each named position, sorted ascending.

    Null values are skipped, and keys must not be null. The first pass counts values per bucket to
    find the bucket containing each position; the second counts only the values in those buckets.
    Bucket boundaries are consecutive squares, so for values up to V, both the buckets per group
    and the distinct values per bucket are bounded by about 2 * sqrt(V), regardless of row count.
    """
    values = df.select(*keys, value.alias("value")).filter(F.col("value").isNotNull())
    values = values.withColumn(
        "band", (F.signum("value") * F.sqrt(F.abs("value"))).cast("bigint")
    )
    bucket_keys = [*keys, "band"]

    def contains_position(name: str) -> Column:
        return F.col(name).between(F.col("before") + 1, F.col("before") + F.col("n"))

    group_size = F.sum("n").over(Window.partitionBy(*keys))
    buckets = _build_cumulative_histogram(values, keys, "band").withColumn(
        "size", group_size
    )
    buckets = buckets.withColumns(
        {name: position_fn(F.col("size")) for name, position_fn in positions.items()}
    )
    offsets = [
        F.when(contains_position(name), F.col(name) - F.col("before")).alias(name)
        for name in positions
    ]
    target_buckets = buckets.select(*bucket_keys, "size", *offsets).dropna(
        how="all", subset=list(positions)
    )

    candidates = join_lookup(values, materialize(target_buckets), bucket_keys, "inner")
    histogram = _build_cumulative_histogram(
        candidates, [*bucket_keys, "size", *positions], "value"
    )
    agg_exprs = [
        F.max(F.when(contains_position(name), F.col("value"))).alias(name)
        for name in positions
    ]
    return histogram.groupBy(*keys, "size").agg(*agg_exprs)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each group's count ``n`` and integer ``median``. Values must be even to be exact."""
    positions = {
        "low": lambda n: F.shiftright(n + 1, 1),
        "high": lambda n: F.shiftright(n, 1) + 1,
    }
    median = F.shiftright(F.col("low") + F.col("high"), 1)
    middle_values = get_values_at_positions(df, keys, value, positions)
    return middle_values.select(*keys, F.col("size").alias("n"), median.alias("median"))


def _build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Count the rows at (``n``) and below (``before``) each value of ``column`` in a group."""
    counts = df.groupBy(*keys, column).agg(F.count("*").alias("n"))
    cumulative_count = F.sum("n").over(Window.partitionBy(*keys).orderBy(column))
    return counts.withColumn("before", cumulative_count - F.col("n"))
