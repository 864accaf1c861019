"""Audit the payment log for conflicting duplicates dropped on write, and for key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.ingest.decode import PAYMENT_COLUMNS
from paytide.schemas import ARRIVAL_ORDER


def find_conflicting_resends(payments: DataFrame) -> DataFrame:
    """Find transactions whose valid messages differ in content. Only the first is stored."""
    message = F.struct(*ARRIVAL_ORDER, "amount", "status")
    versions_df = payments.groupBy(*PAYMENT_COLUMNS).agg(
        F.count("*").alias("n"),
        F.min(message).alias("first"),
        F.max(message).alias("last"),
    )
    transactions_df = versions_df.groupBy("transaction_id").agg(
        F.sum("n").alias("n_messages"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return transactions_df.filter(F.col("n_versions") > 1).select(
        "transaction_id",
        "n_messages",
        "n_versions",
        F.col("first.amount").alias("first_amount"),
        F.col("last.amount").alias("last_amount"),
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
        F.col("last.received_at").alias("last_received_at"),
    )


def find_hot_keys(messages: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return counts for keys with at least ``1 / share_denominator`` of all keyed messages.

    The counts are exact. They are partially aggregated in each task and merged in parallel,
    whereas a frequent-items sketch would send every task's sketch to a single reducer.
    """
    keyed_df = messages.filter(F.col("msg_key").isNotNull())
    counts_df = keyed_df.groupBy("msg_key").agg(F.count("*").alias("n_estimated"))
    total = keyed_df.agg(F.count("*")).scalar()
    return counts_df.filter(F.col("n_estimated") * share_denominator >= total)
