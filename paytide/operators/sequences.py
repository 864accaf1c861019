"""Order-dependent calculations that do not require all of a key's rows to fit in one task.

A window function sorts each key in a single task, which is the best plan for non-skewed keys.
Hot keys are instead range-partitioned on the sort order. Each range is aggregated, then seeded
with the aggregate of the preceding ranges (a parallel prefix scan).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.functions.fields import any_of
from paytide.functions.numbers import zero_if_null
from paytide.operators.rows import union_by_name
from paytide.operators.skew import HotKeys
from paytide.runtime import materialize

# An aggregate that can also merge its own partial results: F.sum, F.min or F.max.
AggregateFn = Callable[[Column | str], Column]


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, AggregateFn],
) -> DataFrame:
    """Replace each named column with its aggregate over the preceding rows of the same key.

    Each key is sorted in a single task, so its rows must fit in one.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
    )


def prefix_scan_skewed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, AggregateFn],
) -> DataFrame:
    """Like ``prefix_scan``, but range-partitioned to support keys of any size."""
    # Range bounds are sampled randomly, so materialize to give both readers the same partitions.
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges = materialize(ranges)

    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    range_totals = ranges.groupBy(*keys, "_range").agg(*agg_exprs)
    seed_rows = prefix_scan(range_totals, keys, ["_range"], aggregates)
    seeded = union_by_name(
        [
            ranges.withColumn("_is_row", F.lit(True)),
            seed_rows.withColumn("_is_row", F.lit(False)),
        ]
    )
    # Keep one task per range. Hash partitioning or coalescing would merge some ranges.
    seeded = seeded.repartitionById(max(len(ranges.inputFiles()), 1), "_range")
    scanned = prefix_scan(seeded, [*keys, "_range"], ["_is_row", *order_by], aggregates)
    return scanned.filter("_is_row").drop("_range", "_is_row")


def with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``row_no``, a global 1-based row number, to a DataFrame of any size."""
    counted = prefix_scan_skewed(
        df.withColumn("row_no", F.lit(1)), [], order_by, {"row_no": F.sum}
    )
    return counted.withColumn("row_no", zero_if_null("row_no") + 1)


def get_top_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows, numbered by ``row_no``. Each task keeps only its own top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("row_no"), "*")


def get_latest_rows(df: DataFrame, n: int, time_col: str) -> DataFrame:
    """Return the latest ``n`` rows, null timestamps first. The other columns break ties."""
    tiebreakers = [
        F.asc_nulls_last(column) for column in df.columns if column != time_col
    ]
    return get_top_rows(df, n, [F.desc_nulls_first(time_col), *tiebreakers])


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: the ``order_by`` and ``value_cols`` of the key's preceding row, or null.

    ``order_by`` is ascending and must be unique within each key.
    """
    current_row = F.struct(*order_by, *value_cols)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return HotKeys.of(df, keys).route(
        df,
        light=lambda subset: subset.withColumn(
            "previous", F.lag(current_row).over(window)
        ),
        heavy=lambda subset: prefix_scan_skewed(
            subset.withColumn("previous", current_row),
            keys,
            order_by,
            {"previous": F.max},
        ),
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``combine(value)`` over a key's rows, up to the current position minus ``lag``.

    A lag of 0 includes the current row and its ties. A trailing-window sum is the difference of
    two running sums, so its cost is independent of the number of rows in the window.
    """

    combine: AggregateFn
    value: Column
    lag: int = 0


@dataclass(frozen=True)
class Timeline:
    """A per-key ordering of rows by integer ``position``. ``row_id`` distinguishes tied rows."""

    keys: Sequence[str]
    position: Column
    row_id: str

    def accumulate(
        self,
        df: DataFrame,
        measures: Mapping[str, RunningAggregate],
        wanted: Column | bool = True,
    ) -> DataFrame:
        """Add one running aggregate column per measure, null where its window is empty.

        All rows contribute to the aggregates, but only those matching ``wanted`` are returned.
        """
        return HotKeys.of(df, self.keys).route(
            df,
            light=lambda subset: self.accumulate_whole_keys(subset, measures).filter(
                F.lit(wanted)
            ),
            heavy=lambda subset: self.accumulate_split_keys(subset, measures, wanted),
        )

    def accumulate_whole_keys(
        self, df: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute running aggregates with window functions. Each key must fit in one task."""
        window = Window.partitionBy(*self.keys).orderBy("_position")
        totals = {
            name: measure.combine(measure.value).over(
                window.rangeBetween(Window.unboundedPreceding, -measure.lag)
            )
            for name, measure in measures.items()
        }
        return (
            df.withColumn("_position", self.position)
            .withColumns(totals)
            .drop("_position")
        )

    def accumulate_split_keys(
        self,
        df: DataFrame,
        measures: Mapping[str, RunningAggregate],
        wanted: Column | bool = True,
    ) -> DataFrame:
        """Compute running aggregates with a parallel prefix scan, for keys of any size.

        Each row emits update events at ``position + lag`` and a read event at its own position.
        Reads sort after all updates at the same position.
        """
        non_key_cols = [column for column in df.columns if column not in self.keys]

        def build_event(lag: int | None) -> Column:
            """Build the update event for measures with this lag, or the read event for ``None``."""
            values = (
                F.when(F.lit(measure.lag == lag), measure.value).alias(name)
                for name, measure in measures.items()
            )
            position = (F.col("_position") + (lag or 0)).alias("_event_position")
            return F.struct(position, F.lit(lag is None).alias("_reads"), *values)

        lags = [None, *sorted({measure.lag for measure in measures.values()})]
        has_value = any_of(F.col(name).isNotNull() for name in measures)
        events = (
            df.withColumns({"_position": self.position, "_tie": F.hash(self.row_id)})
            .select("*", F.inline(F.array(*map(build_event, lags))))
            .filter((F.col("_reads") & wanted) | has_value)
            .withColumns(
                {
                    column: F.when(F.col("_reads"), F.col(column))
                    for column in non_key_cols
                }
            )
        )
        scanned = prefix_scan_skewed(
            events.drop("_position"),
            self.keys,
            ["_event_position", "_reads", "_tie"],
            {name: measure.combine for name, measure in measures.items()},
        )
        return scanned.filter("_reads").select(*df.columns, *measures)
