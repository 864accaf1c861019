"""Daily CSV payment snapshots, sorted oldest first. Phone numbers are never exported."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.exports.lake import Dataset, Lake
from paytide.functions.numbers import zero_if_null
from paytide.functions.times import day_of, is_on_days_with_pushdown
from paytide.operators.rows import collect_distinct_days
from paytide.reports.payments import is_stored_late
from paytide.schemas import PAYMENTS

SNAPSHOTS = Dataset("paiements", "csv", PAYMENTS.without("phone", "created_at"))

_SORT_COLUMNS = ("txn_ts", "transaction_id")


def export_day(lake: Lake, payments: DataFrame, day: date) -> None:
    """Export one day's payments. A day without payments produces a header-only file."""
    lake.replace_day(
        SNAPSHOTS,
        payments.filter(is_on_days_with_pushdown("txn_ts", [day])).orderBy(
            *_SORT_COLUMNS
        ),
        day,
    )


def export_all_days(lake: Lake, payments: DataFrame) -> None:
    """Export every day on which ``payments`` has rows."""
    lake.replace_days(SNAPSHOTS, payments, day_of("txn_ts"), _SORT_COLUMNS)


def export_late_days(lake: Lake, payments: DataFrame) -> list[date]:
    """Fully re-export the days with late-arriving payments and return those days."""
    days = collect_distinct_days(payments.filter(is_stored_late()), day_of("txn_ts"))
    export_all_days(lake, payments.filter(is_on_days_with_pushdown("txn_ts", days)))
    return days


def reconcile_days(lake: Lake, payments: DataFrame) -> DataFrame:
    """Return ``n_stored``, ``n_exported`` and ``is_current`` for each stored or exported day.

    Each side is aggregated to a daily count and checksum. This avoids shuffling individual
    payments and detects changed values as well as missing rows.
    """
    stored_df = _compute_daily_checksums(
        payments.withColumn("day", day_of("txn_ts")), "stored"
    )
    exported_df = _compute_daily_checksums(lake.read(SNAPSHOTS), "exported")
    return stored_df.join(exported_df, "day", "full").select(
        "day",
        zero_if_null("stored.n").alias("n_stored"),
        zero_if_null("exported.n").alias("n_exported"),
        F.col("stored").eqNullSafe(F.col("exported")).alias("is_current"),
    )


def repair_days(lake: Lake, payments: DataFrame) -> list[date]:
    """Re-export the days whose snapshots differ from ``payments`` and return those days.

    This propagates late payments, bulk loads and erasures to the lake. A day that exists only in
    the lake may be an archive, so it is retained until ``export_day`` is run for it.
    """
    stale_df = reconcile_days(lake, payments).filter(
        ~F.col("is_current") & (F.col("n_stored") > 0)
    )
    days = collect_distinct_days(stale_df, F.col("day"))
    export_all_days(lake, payments.filter(is_on_days_with_pushdown("txn_ts", days)))
    return days


def _compute_daily_checksums(df: DataFrame, output_column: str) -> DataFrame:
    # Fill null strings: CSV does not distinguish them from empty ones, and the hash skips nulls.
    row_hash = F.xxhash64(*(field.name for field in SNAPSHOTS.fields)).cast(
        "decimal(20,0)"
    )
    summary = F.struct(F.count("*").alias("n"), F.sum(row_hash).alias("checksum"))
    return df.fillna("").groupBy("day").agg(summary.alias(output_column))
