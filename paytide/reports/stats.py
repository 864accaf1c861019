"""Compute, upsert and audit the daily statistics table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.functions.numbers import zero_if_null
from paytide.functions.times import day_of, timestamp
from paytide.operators.rows import (
    fill_missing_days,
    create_days_df,
    union_by_name,
    upsert,
)
from paytide.operators.sequences import get_top_rows
from paytide.reports.payments import totals
from paytide.reports.rates import compute_daily_mean_rates
from paytide.schemas import ANOMALIES, DAILY_STATS, FX_RATES, PAYMENTS
from paytide.sources.warehouse import Warehouse

MEASURES = DAILY_STATS.without("stat_date", "created_at")

# These measures default to 0 on days with no source rows; the others stay null.
_ZERO_FILL_COLUMNS = ("n_payments", "total_amount", "mean_amount", "n_anomalies")


def daily_stats(
    payments: DataFrame,
    anomalies: DataFrame,
    rates: DataFrame,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Compute statistics for ``days``, or for every day from the first payment to the last.

    Payments of any status are counted by transaction date and anomalies by detection date. Rates
    are averaged across all currency pairs. Days with no data still get a row.
    """
    daily_payments = _aggregate_daily_payments(payments)
    if days is None:
        date_spine = fill_missing_days(daily_payments)
    else:
        date_spine = create_days_df(payments.sparkSession, days).join(
            daily_payments, "day", "left"
        )
    joined = date_spine.join(_count_daily_anomalies(anomalies), "day", "left")
    joined = joined.join(compute_daily_mean_rates(rates), "day", "left")
    return joined.withColumns(
        {name: zero_if_null(name) for name in _ZERO_FILL_COLUMNS}
    ).select(
        F.col("day").alias("stat_date"),
        *(F.col(field.name).cast(field.type) for field in MEASURES),
    )


def refresh_daily_stats(
    warehouse: Warehouse, now: datetime, days: Collection[date] | None = None
) -> None:
    """Recompute and upsert ``days``, or all history. New rows get ``now`` as ``created_at``."""
    facts = (warehouse.read(table, days) for table in (PAYMENTS, ANOMALIES, FX_RATES))
    updates = daily_stats(*facts, days).withColumn("created_at", timestamp(now))
    merged = upsert(
        warehouse.read(DAILY_STATS), updates, DAILY_STATS.key, keep=["created_at"]
    )
    warehouse.replace(DAILY_STATS, merged)


def stats_history(stats: DataFrame, n: int = 30) -> DataFrame:
    """Return the latest ``n`` stored rows. Missing days are not filled in."""
    output_cols = [
        "stat_date",
        "n_payments",
        "total_amount",
        "n_wave",
        "n_orange",
        "n_anomalies",
    ]
    return get_top_rows(stats.select(*output_cols), n, [F.desc("stat_date")])


def audit_stale_stats(
    stats: DataFrame, payments: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Compare stored and recomputed statistics, marking each day as missing, current or stale."""
    measures = {
        "payments": "n_payments",
        "amount": "total_amount",
        "anomalies": "n_anomalies",
    }
    stored = stats.select(
        F.col("stat_date").alias("day"), F.struct(*measures.values()).alias("stored")
    )
    actual = _aggregate_daily_payments(payments).join(
        _count_daily_anomalies(anomalies), "day", "full"
    )

    comparison_cols, all_match = [], F.lit(True)
    for label, column in measures.items():
        stored_value = F.col("stored")[column]
        actual_value = zero_if_null(column)
        comparison_cols += [
            stored_value.alias(f"stored_{label}"),
            actual_value.alias(f"actual_{label}"),
        ]
        all_match &= stored_value == actual_value
    verdict = (
        F.when(F.col("stored").isNull(), "missing")
        .when(all_match, "current")
        .otherwise("stale")
    )
    return actual.join(stored, "day", "full").select(
        "day", *comparison_cols, verdict.alias("verdict")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def _aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    return totals(payments, day_of("txn_ts").alias("day"))


def _count_daily_anomalies(anomalies: DataFrame) -> DataFrame:
    timestamped = anomalies.filter(F.col("detected_at").isNotNull())
    return timestamped.groupBy(day_of("detected_at").alias("day")).agg(
        F.count("*").alias("n_anomalies")
    )
