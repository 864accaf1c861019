"""Payment aggregates and listings. Amounts are summed regardless of currency.

The reports built on ``totals`` accept either raw payments or the much smaller output of
``pre_aggregate_payments``, so several of them can share a single scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.domain import FAILED, ORANGE_MONEY, SUCCESS, WAVE
from paytide.functions.numbers import zero_if_null, sum_where
from paytide.functions.times import day_of, is_on_days_with_pushdown
from paytide.operators.sequences import get_top_rows
from paytide.reports.anomalies import filter_detected_on, with_anomaly_counts
from paytide.schemas import MONEY, TIMESTAMP, TOTAL


def pre_aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments by day, method and status, storing the row count in ``weight``."""
    day_start = day_of("txn_ts").cast(TIMESTAMP).alias("txn_ts")
    return payments.groupBy(day_start, "method", "status").agg(
        F.count("*").alias("weight"), F.sum("amount").alias("amount")
    )


def filter_successful(payments: DataFrame) -> DataFrame:
    """Return only successful payments."""
    return payments.filter(F.col("status") == SUCCESS)


def filter_known_clients(payments: DataFrame) -> DataFrame:
    """Return payments with a non-null ``client_id``."""
    return payments.filter(F.col("client_id").isNotNull())


def is_stored_late() -> Column:
    """Return whether a payment was ingested after its transaction date. Never null."""
    return F.coalesce(day_of("created_at") > day_of("txn_ts"), F.lit(False))


def totals(payments: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute each group's count, total, exact mean and counts by status and main method.

    Without grouping columns the result always has one row. For empty input, every column of that
    row except ``n_payments`` is null.
    """
    weight = F.col("weight") if "weight" in payments.columns else F.lit(1)
    aggregated = payments.groupBy(*group_cols).agg(
        zero_if_null(F.sum(weight)).alias("n_payments"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        sum_where(F.col("status") == SUCCESS, weight).alias("n_success"),
        sum_where(F.col("status") == FAILED, weight).alias("n_failed"),
        sum_where(F.col("method") == WAVE, weight).alias("n_wave"),
        sum_where(F.col("method") == ORANGE_MONEY, weight).alias("n_orange"),
    )
    return aggregated.withColumn(
        "mean_amount", F.try_divide("total_amount", "n_payments")
    )


def global_stats(payments: DataFrame) -> DataFrame:
    """Return one row of all-time totals over payments of any status."""
    mean = F.col("mean_amount").cast(MONEY)
    return totals(payments).select(
        "n_payments",
        "total_amount",
        mean,
        "n_success",
        "n_failed",
        "n_wave",
        "n_orange",
    )


def day_kpis(payments: DataFrame, anomalies: DataFrame, day: date) -> DataFrame:
    """Return one row of KPIs for ``day``. Anomalies are counted by detection date."""
    return totals(payments.filter(is_on_days_with_pushdown("txn_ts", [day]))).select(
        "n_payments",
        zero_if_null("total_amount").alias("total_amount"),
        zero_if_null(F.col("mean_amount").cast("double")).alias("mean_amount"),
        "n_success",
        "n_failed",
        filter_detected_on(anomalies, day)
        .agg(F.count("*"))
        .scalar()
        .alias("n_anomalies"),
    )


def daily_by_method(payments: DataFrame) -> DataFrame:
    """Aggregate successful payments by day and method, newest day first."""
    daily = totals(filter_successful(payments), day_of("txn_ts").alias("day"), "method")
    mean = F.col("mean_amount").cast("double")
    report = daily.select("day", "method", "n_payments", "total_amount", mean)
    return report.orderBy(F.desc("day"), "method")


def daily_trend(payments: DataFrame) -> DataFrame:
    """Aggregate successful payments by day, with totals in whole francs, oldest day first."""
    daily = totals(filter_successful(payments), day_of("txn_ts").alias("day"))
    rounded_total = F.col("total_amount").cast("decimal(25,0)")
    return daily.select("day", "n_payments", rounded_total).orderBy("day")


def method_breakdown(payments: DataFrame) -> DataFrame:
    """Aggregate successful payments by method, with percentage shares, most used first."""
    method_totals = totals(filter_successful(payments), "method").select(
        "method", "n_payments", "total_amount"
    )
    total_count = F.sum("n_payments").over(Window.partitionBy())
    share = F.bround((F.col("n_payments") * 100).cast("decimal(20,0)") / total_count, 1)
    report = method_totals.withColumn("share_pct", share.cast("decimal(4,1)"))
    return report.orderBy(F.desc("n_payments"), "method")


def rollup_by_country_and_method(
    payments: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Aggregate volume, failures and flagged payments by country and method, with all subtotals.

    ``grain`` distinguishes subtotal rows from groups with a null country. The cube runs on
    pre-aggregated data to avoid replicating every payment for each grouping set.
    """
    base_totals = (
        with_anomaly_counts(payments, anomalies)
        .groupBy("country", "method")
        .agg(
            F.count("*").alias("n_payments"),
            F.sum("amount").alias("total_amount"),
            F.count_if(F.col("status") == FAILED).alias("n_failed"),
            F.count_if(F.col("n_anomalies") > 0).alias("n_flagged"),
        )
    )
    grain_labels = F.lit(["country_method", "country", "method", "all"])
    cube = base_totals.cube("country", "method").agg(
        F.get(grain_labels, F.grouping_id().cast("int")).alias("grain"),
        F.sum("n_payments").alias("n_payments"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
        F.sum("n_failed").alias("n_failed"),
        F.sum("n_flagged").alias("n_flagged"),
    )
    return cube.select("grain", *base_totals.columns)


def recent_payments(payments: DataFrame, n: int = 20) -> DataFrame:
    """Return the latest ``n`` payments by transaction time."""
    return get_top_rows(payments, n, [F.desc("txn_ts"), "transaction_id"])


def last_ingested(payments: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently ingested payments, as an ingestion health check."""
    latest = get_top_rows(
        payments, n, [F.desc_nulls_first("created_at"), "transaction_id"]
    )
    return latest.select(
        "row_no", "transaction_id", "amount", "method", "status", "country"
    )
