"""Sessionize streamed payments by client.

Spark's session windows require a watermark, which would drop late payments. The output table
serves as the state instead, so an arbitrarily late payment can extend a session or merge two.
Stored sessions are split at midnight, so a payment only updates its own day partition, regardless
of session length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide.domain import FAILED, SUCCESS
from paytide.functions.numbers import sum_where
from paytide.functions.times import MINUTE, day_of, micros_between, time_bucket
from paytide.operators.rows import collect_distinct_days, union_by_name
from paytide.schemas import TIMESTAMP, TOTAL, Table
from paytide.sources.topics import Topic
from paytide.streaming.consumer import Consumer, MicroBatch
from paytide.streaming.dedup import first_payments

SESSIONS = Table.of(
    "sessions",
    key=("client_id", "first_txn_ts"),
    time="first_txn_ts",
    client_id="string",
    first_txn_ts=TIMESTAMP,
    last_txn_ts=TIMESTAMP,
    n_payments="bigint",
    n_failed="bigint",
    spent=TOTAL,
)
MAX_GAP = 30 * MINUTE


def start_sessions(
    consumer: Consumer, topic: Topic, max_gap: int = MAX_GAP
) -> StreamingQuery:
    """Maintain the sessions table. A gap of more than ``max_gap`` microseconds ends a session."""
    sessions_table = consumer.keyed_table(SESSIONS)

    def process_batch(batch: MicroBatch) -> None:
        stored_df = sessions_table.read(
            collect_distinct_days(batch.rows, day_of("txn_ts"))
        )
        intervals_df = union_by_name(
            [_build_activity_intervals(batch.rows, max_gap), stored_df]
        )
        with_day_df = intervals_df.withColumn("day", day_of("first_txn_ts"))
        sessions_table.replace(
            _merge_intervals(with_day_df, max_gap, "client_id", "day"), batch.number
        )

    payments_df = first_payments(
        consumer.payments(topic), ["client_id", "txn_ts", "status", "amount"]
    )
    return consumer.launch(
        payments_df.dropna(subset=["client_id"]), process_batch, large_state=True
    )


def read_sessions(consumer: Consumer, max_gap: int = MAX_GAP) -> DataFrame:
    """Read the stored sessions, merging those that were split at midnight."""
    return _merge_intervals(consumer.keyed_table(SESSIONS).read(), max_gap, "client_id")


def _merge_intervals(intervals_df: DataFrame, max_gap: int, *keys: str) -> DataFrame:
    """Merge each key's activity intervals that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_txn_ts")
    prev_max_end = F.max("last_txn_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens", micros_between(prev_max_end, F.col("first_txn_ts")) > max_gap
    )
    sessionized_df = flagged_df.withColumn("session", F.count_if("opens").over(window))
    merged_df = sessionized_df.groupBy(*keys, "session").agg(
        F.min("first_txn_ts").alias("first_txn_ts"),
        F.max("last_txn_ts").alias("last_txn_ts"),
        *(F.sum(name).alias(name) for name in ("n_payments", "n_failed", "spent")),
    )
    return merged_df.selectExpr(*SESSIONS.casts)


def _build_activity_intervals(payments_df: DataFrame, max_gap: int) -> DataFrame:
    """Pre-aggregate payments into ``max_gap``-wide time buckets, which cannot span two sessions.

    This bounds the number of intervals per client and day, regardless of payment volume.
    """
    status = F.col("status")
    bucket = time_bucket(F.col("txn_ts"), max_gap).alias("slot")
    return payments_df.groupBy("client_id", day_of("txn_ts").alias("day"), bucket).agg(
        F.min("txn_ts").alias("first_txn_ts"),
        F.max("txn_ts").alias("last_txn_ts"),
        F.count("*").alias("n_payments"),
        F.count_if(status == FAILED).alias("n_failed"),
        sum_where(status == SUCCESS, F.col("amount")).alias("spent"),
    )
