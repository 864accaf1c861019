"""Skew-aware joins that broadcast where possible to avoid shuffling the large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.operators.sizes import fits_broadcast
from paytide.operators.skew import HotKeys
from paytide.runtime import materialize


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise Spark picks the join strategy."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with one row per key."""
    return HotKeys.of(df, keys).join(df, lookup_df, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
    reused: bool = False,
) -> DataFrame:
    """Like ``join_skewed``, but broadcast a small lookup table to avoid shuffling ``df``.

    ``table_rows`` is an optional upper bound on the lookup table's row count. Set ``reused`` if
    the result is read more than once, for example by another lookup: a shuffle join is then
    materialized so that it runs only once.
    """
    if fits_broadcast(lookup_df, table_rows):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    joined = join_skewed(df, lookup_df, keys, how)
    return materialize(joined) if reused else joined


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large table to ``keys_df``. A small key set is broadcast to avoid a shuffle."""
    return df.join(broadcast_if_small(keys_df.select(*keys)), list(keys), "left_semi")
