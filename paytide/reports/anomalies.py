"""Reports on the anomaly log. The log has no primary key, and rows are not deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.domain import SEVERITIES
from paytide.functions.times import is_on_days_with_pushdown
from paytide.operators.joins import join_skewed, filter_by_keys
from paytide.operators.sequences import get_latest_rows


def is_open() -> Column:
    """Return a predicate for unresolved anomalies. A null ``resolved`` does not count as open."""
    return ~F.col("resolved")


def filter_detected_on(anomalies: DataFrame, day: date) -> DataFrame:
    """Return the anomalies detected on ``day``, including resolved ones."""
    return anomalies.filter(is_on_days_with_pushdown("detected_at", [day]))


def with_anomaly_counts(payments: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add ``n_anomalies`` and ``n_open`` to each payment. The join is one-to-one."""
    counts = anomalies.groupBy("transaction_id").agg(
        F.count("*").alias("n_anomalies"), F.count_if(is_open()).alias("n_open")
    )
    return payments.join(counts, "transaction_id", "left").fillna(
        0, ["n_anomalies", "n_open"]
    )


def active_anomalies(anomalies: DataFrame, payments: DataFrame) -> DataFrame:
    """Return open anomalies, newest first, with the payer's phone (null if no payment matches)."""
    phones = payments.select("transaction_id", "phone")
    active = join_skewed(anomalies.filter(is_open()), phones, ["transaction_id"])
    return active.orderBy(F.desc_nulls_first("detected_at"), "transaction_id")


def active_anomalies_preview(
    anomalies: DataFrame, payments: DataFrame, n: int = 20
) -> DataFrame:
    """Return the latest ``n`` open anomalies, looking up the payer's phone for those rows only."""
    latest = get_latest_rows(anomalies.filter(is_open()), n, "detected_at")
    phones = filter_by_keys(
        payments.select("transaction_id", "phone"), latest, ["transaction_id"]
    )
    preview = latest.join(phones, "transaction_id", "left")
    return preview.select(*latest.columns, "phone").orderBy("row_no")


def recent_anomalies(anomalies: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most recently detected anomalies, including resolved ones."""
    columns = [
        "transaction_id",
        "anomaly_type",
        "severity",
        "amount",
        "country",
        "detected_at",
    ]
    return get_latest_rows(anomalies.select(*columns), n, "detected_at")


def anomaly_breakdown(anomalies: DataFrame) -> DataFrame:
    """Count anomalies by type and severity, sorted by descending count."""
    counts = anomalies.groupBy("anomaly_type", "severity").agg(
        F.count("*").alias("n_anomalies")
    )
    return counts.orderBy(
        F.desc("n_anomalies"), "anomaly_type", F.asc_nulls_last("severity")
    )


def count_anomalies_for_day(anomalies: DataFrame, day: date) -> DataFrame:
    """Count a day's anomalies by type and, separately, by non-null severity."""
    unpivoted = filter_detected_on(anomalies, day).unpivot(
        [], ["anomaly_type", "severity"], "facet", "label"
    )
    return (
        unpivoted.dropna()
        .groupBy("facet", "label")
        .agg(F.count("*").alias("n_anomalies"))
    )


def anomaly_pivot(anomalies: DataFrame) -> DataFrame:
    """Count anomalies by type, pivoted on severity. Non-standard severities go in ``n_other``."""
    severity = F.col("severity")
    severity_counts = [
        F.count_if(severity == level).alias(f"n_{level.lower()}")
        for level in SEVERITIES
    ]
    other_count = F.count_if(~severity.isin(*SEVERITIES)).alias("n_other")
    return (
        anomalies.filter(severity.isNotNull())
        .groupBy("anomaly_type")
        .agg(*severity_counts, other_count)
    )
