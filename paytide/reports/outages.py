"""Outage detection for payment operators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.domain import FAILED
from paytide.functions.numbers import sum_where
from paytide.functions.times import HOUR, epoch_micros, hour_start
from paytide.schemas import TOTAL


def detect_method_outages(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Find periods of consecutive clock hours in which over half of a method's payments failed.

    An hour with fewer than ``min_payments`` is too small a sample and ends the outage. Payments
    are aggregated to one row per method and hour before any sorting.
    """
    has_failed = F.col("status") == FAILED
    hourly = payments.groupBy("method", hour_start(F.col("txn_ts")).alias("hour")).agg(
        F.count("*").alias("n_payments"),
        F.count_if(has_failed).alias("n_failed"),
        sum_where(has_failed, F.col("amount")).alias("failed_amount"),
    )
    n_payments = F.col("n_payments")
    outage_hours = hourly.filter(
        (n_payments >= min_payments) & (F.col("n_failed") * 2 > n_payments)
    )
    # Gaps and islands: hour minus rank is constant over consecutive hours, identifying the outage.
    rank = F.row_number().over(Window.partitionBy("method").orderBy("hour"))
    return (
        outage_hours.withColumn("run", epoch_micros(F.col("hour")) - rank * HOUR)
        .groupBy("method", "run")
        .agg(
            F.min("hour").alias("outage_start"),
            (F.max("hour") + timedelta(hours=1)).alias("outage_end"),
            F.sum("n_payments").alias("n_payments"),
            F.sum("n_failed").alias("n_failed"),
            F.sum("failed_amount").cast(TOTAL).alias("failed_amount"),
        )
        .drop("run")
    )
