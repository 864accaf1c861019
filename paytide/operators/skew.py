"""Detect hot keys and process their rows without shuffling them to a single task.

A key is hot if it has more than 20,000 rows and would fill half of an average shuffle partition.
The session setting ``spark.paytide.heavyKeyRows`` overrides this rule with a fixed row threshold.
It affects only the query plan, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.operators.sizes import fits_broadcast
from paytide.runtime import get_shuffle_partitions

HOT_KEY_SETTING = "spark.paytide.heavyKeyRows"

_MIN_HOT_KEY_ROWS = 20_000
_MAX_LISTED_KEYS = 1_000
# An unlisted key may reach this multiple of the hot-key threshold and still run in one task.
_UNLISTED_ALLOWANCE = 50
_SALT_BUCKETS = 32

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Up to 1,000 of a DataFrame's hottest keys, identified by hash.

    A hash collision only routes a non-skewed key through the hot-key path. ``covers_all`` is
    false if keys that are too large for one task did not fit in the list.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    covers_all: bool = True

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by row count, shuffling only a hash and a partial count per key."""
        spark = df.sparkSession
        override = spark.conf.get(HOT_KEY_SETTING, None)
        threshold = int(override or _MIN_HOT_KEY_ROWS)
        counts = df.groupBy(F.xxhash64(*keys).alias("hash")).agg(
            F.count("*").alias("n")
        )
        # Group non-skewed keys under a null hash, so the same pass also gives the total row count.
        candidate_hash = F.when(F.col("n") > threshold, F.col("hash")).alias("hash")
        totals = counts.groupBy(candidate_hash).agg(F.sum("n").alias("n"))
        top_counts = totals.orderBy(F.isnotnull("hash"), F.desc("n")).take(
            _MAX_LISTED_KEYS + 1
        )
        min_rows = (
            0
            if override
            else sum(row.n for row in top_counts) / get_shuffle_partitions(spark) / 2
        )
        hot_keys = [
            row for row in top_counts if row.hash is not None and row.n > min_rows
        ][:_MAX_LISTED_KEYS]
        covers_all = (
            len(hot_keys) < _MAX_LISTED_KEYS
            or hot_keys[-1].n <= threshold * _UNLISTED_ALLOWANCE
        )
        return cls(tuple(keys), tuple(row.hash for row in hot_keys), covers_all)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a listed hot key. Never null."""
        return F.xxhash64(*self.keys).isin(list(self.hashes))

    def route(self, df: DataFrame, light: Transform, heavy: Transform) -> DataFrame:
        """Apply ``light`` to non-skewed keys and the equivalent ``heavy`` transform to hot keys."""
        if not self:
            return light(df)
        if not self.covers_all:
            return heavy(df)
        return light(df.filter(~self.matches)).unionByName(
            heavy(df.filter(self.matches))
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join to a lookup table with one row per key and matching key types.

        Lookup rows for the listed keys (at most 1,000) are broadcast to avoid shuffling hot-key
        rows. If they are too wide to broadcast, the hot-key rows are salted instead. If the list
        does not cover all hot keys, the remaining rows are salted.
        """
        keys = list(self.keys)
        if not self:
            return df.join(lookup_df, keys, how)
        regular_df = df.filter(~self.matches)
        if self.covers_all:
            regular_df = regular_df.join(lookup_df, keys, how)
        else:
            regular_df = self._join_salted(regular_df, lookup_df, how, _SALT_BUCKETS)
        hot_df = df.filter(self.matches)
        hot_lookup_df = lookup_df.filter(self.matches)
        if fits_broadcast(hot_lookup_df, len(self.hashes)):
            hot_df = hot_df.join(F.broadcast(hot_lookup_df), keys, how)
        else:
            hot_df = self._join_salted(
                hot_df, hot_lookup_df, how, get_shuffle_partitions(df.sparkSession)
            )
        return regular_df.unionByName(hot_df)

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregates to every row. Keys must not be null."""
        window = Window.partitionBy(*self.keys)

        def aggregate_by_window(subset: DataFrame) -> DataFrame:
            return subset.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        def aggregate_by_join(subset: DataFrame) -> DataFrame:
            agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
            totals = subset.groupBy(*self.keys).agg(*agg_exprs)
            base_df = subset.drop(*aggregates)
            if self.covers_all:
                return base_df.join(F.broadcast(totals), list(self.keys))
            return self.join(base_df, totals)

        return self.route(df, aggregate_by_window, aggregate_by_join)

    def _join_salted(
        self, df: DataFrame, lookup_df: DataFrame, how: str, n_salts: int
    ) -> DataFrame:
        salted = df.withColumn("_salt", F.spark_partition_id() % n_salts)
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")
