"""As-of join: match each row to the latest time series value at or before its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.functions.times import DAY, HOUR, MINUTE, time_bucket
from paytide.operators.rows import union_by_name
from paytide.operators.sequences import prefix_scan_skewed, prefix_scan
from paytide.operators.skew import HotKeys
from paytide.runtime import get_shuffle_partitions

# Series rows are structs with the timestamp as the first field, so max returns the latest.
_AS_OF_AGGREGATES = {"as_of": F.max}


def join_as_of(
    df: DataFrame, time_col: str, id_col: str, series: DataFrame, series_time_col: str
) -> DataFrame:
    """Add ``as_of``: the latest row of ``series`` at or before each row's timestamp, or null.

    Timestamp ties resolve to the greatest series row, comparing columns from left to right.

    Both sides are unioned and sorted within short time buckets, which avoids pairing rows or
    replicating either side. Each bucket is seeded with the last value from earlier buckets, found
    by scanning one row per bucket. Skewed buckets are split by time and then by ``id_col``.
    """
    # Use finer buckets with more partitions, as long as a year of buckets still fits in one task.
    bucket_width = min(
        max(DAY // get_shuffle_partitions(df.sparkSession), MINUTE), HOUR
    )

    def with_time_bucket(input_df: DataFrame, column: str) -> DataFrame:
        ts = F.col(column)
        return input_df.withColumns(
            {"_slot": time_bucket(ts, bucket_width), "_time": ts}
        )

    value_cols = [column for column in series.columns if column != series_time_col]
    latest = F.max(F.struct(series_time_col, *value_cols)).alias("as_of")
    right_df = with_time_bucket(series, series_time_col)
    left_df = with_time_bucket(df, time_col).withColumn("_probe", F.hash(id_col))

    bucket_latest = (
        union_by_name([right_df, left_df.select("_slot").distinct()])
        .groupBy("_slot")
        .agg(latest)
    )
    seed_rows = prefix_scan(bucket_latest, [], ["_slot"], _AS_OF_AGGREGATES)
    events = union_by_name(
        [left_df, right_df.groupBy("_slot", "_time").agg(latest), seed_rows]
    )
    # Nulls sort first, so the seed row starts its bucket and series rows precede tied left rows.
    order_by = ["_time", "_probe"]
    buckets = left_df.select("_slot").union(right_df.select("_slot"))
    joined = HotKeys.of(buckets, ["_slot"]).route(
        events,
        light=lambda subset: prefix_scan(
            subset, ["_slot"], order_by, _AS_OF_AGGREGATES
        ),
        heavy=lambda subset: prefix_scan_skewed(
            subset, ["_slot"], order_by, _AS_OF_AGGREGATES
        ),
    )
    return joined.filter(F.col("_probe").isNotNull()).select(*df.columns, "as_of")
