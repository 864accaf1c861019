"""Running totals of streamed payments by event time: daily sales and client bursts.

Payments are deduplicated first. Each batch then adds its sums to the stored totals for the
affected days only, so late-arriving payments are always counted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide.domain import FAILED
from paytide.functions.times import day_of
from paytide.operators.rows import collect_distinct_days, union_by_name
from paytide.reports.payments import filter_successful
from paytide.schemas import TIMESTAMP, TOTAL, Table
from paytide.sources.folders import KeyedFolder
from paytide.sources.topics import Topic
from paytide.streaming.consumer import Consumer, MicroBatch
from paytide.streaming.dedup import first_payments

DAILY_TOTALS = Table.of(
    "daily_totals",
    key=("day", "method"),
    time="day",
    day="date",
    method="string",
    n_payments="bigint",
    total_amount=TOTAL,
    mean_amount="double",
)
BURSTS = Table.of(
    "bursts",
    key=("client_id", "window_start"),
    time="window_start",
    client_id="string",
    window_start=TIMESTAMP,
    n_payments="bigint",
    n_failed="bigint",
    total_amount=TOTAL,
)
_WINDOW_TOTALS = replace(BURSTS, name="window_totals")


def start_daily_totals(consumer: Consumer, topic: Topic) -> StreamingQuery:
    """Maintain the count, total and mean of successful payments by day and method."""
    totals_table = consumer.keyed_table(DAILY_TOTALS)

    def process_batch(batch: MicroBatch) -> None:
        batch_totals_df = batch.rows.groupBy(
            day_of("txn_ts").alias("day"), "method"
        ).agg(F.count("*").alias("n_payments"), F.sum("amount").alias("total_amount"))
        merged_df = _merge_with_stored_totals(batch_totals_df, totals_table)
        # Summing twice widens the decimal precision; without the cast, division yields a scale of 6.
        mean_amount = F.col("total_amount").cast(TOTAL) / F.col("n_payments")
        totals_table.replace(
            merged_df.withColumn("mean_amount", mean_amount), batch.number
        )

    payments_df = first_payments(
        consumer.payments(topic), ["txn_ts", "method", "status", "amount"]
    )
    return consumer.launch(
        filter_successful(payments_df), process_batch, large_state=True
    )


def start_burst_detection(
    consumer: Consumer, topic: Topic, min_payments: int = 5, window_minutes: int = 10
) -> StreamingQuery:
    """Record a burst as soon as a client reaches ``min_payments`` payments in a sliding window.

    The slide interval is half the window duration, so each payment falls in two windows.
    """
    window_totals_table = consumer.keyed_table(_WINDOW_TOTALS)
    bursts_table = consumer.keyed_table(BURSTS)
    sliding_window = F.window(
        "txn_ts", f"{window_minutes} minutes", f"{window_minutes * 30} seconds"
    )

    def process_batch(batch: MicroBatch) -> None:
        windowed_df = batch.rows.withColumn("window_start", sliding_window["start"])
        batch_totals_df = windowed_df.groupBy(*BURSTS.key).agg(
            F.count("*").alias("n_payments"),
            F.count_if(F.col("status") == FAILED).alias("n_failed"),
            F.sum("amount").alias("total_amount"),
        )
        merged_df = window_totals_table.replace(
            _merge_with_stored_totals(batch_totals_df, window_totals_table),
            batch.number,
        )
        bursts_table.replace(
            merged_df.filter(F.col("n_payments") >= min_payments), batch.number
        )

    payments_df = first_payments(
        consumer.payments(topic), ["client_id", "txn_ts", "status", "amount"]
    )
    return consumer.launch(
        payments_df.dropna(subset=["client_id"]), process_batch, large_state=True
    )


def _merge_with_stored_totals(
    batch_totals_df: DataFrame, folder: KeyedFolder
) -> DataFrame:
    """Return the stored totals plus the batch totals for the days the batch affects."""
    key_columns = folder.table.key
    stored_df = folder.read(
        collect_distinct_days(batch_totals_df, day_of(folder.table.time_column))
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in batch_totals_df.columns
        if name not in key_columns
    )
    return (
        union_by_name([batch_totals_df, stored_df])
        .groupBy(*key_columns)
        .agg(*sum_exprs)
    )
