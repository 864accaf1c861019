"""Ingest the payment and rate streams, then refresh the statistics for every affected day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.functions.times import day_of
from paytide.ingest.rules import DEFAULT_RULES, RuleSet
from paytide.operators.rows import collect_distinct_days, union_by_name
from paytide.reports.stats import refresh_daily_stats
from paytide.runtime import run_concurrently
from paytide.schemas import ANOMALIES, FX_RATES, PAYMENTS
from paytide.sources.folders import AppendOnlyFolder
from paytide.sources.topics import StartPosition, Topic
from paytide.sources.warehouse import Warehouse
from paytide.streaming.consumer import Consumer, MicroBatch
from paytide.streaming.ingestion import start_payment_ingestion, start_rate_ingestion


def run_ingest_to_stats(
    warehouse: Warehouse,
    payment_topic: Topic,
    rate_topic: Topic,
    alerts: Topic,
    progress: str,
    now: datetime,
    rule_set: RuleSet = DEFAULT_RULES,
    start: StartPosition | None = None,
) -> None:
    """Ingest pending messages and upsert the statistics for each day with new rows.

    The statistics step is itself a streaming consumer of the files that ingestion appends. Its
    checkpoint tracks which files have been processed, so a failure between the steps skips no
    days and the next run recomputes only the affected ones.

    With no checkpoint or ``start``, payments are read from the latest offset and rates from the
    earliest.
    """
    spark = warehouse.spark
    payment_consumer, rate_consumer, stats_consumer = (
        Consumer(spark, f"{progress}/{step}", start)
        for step in ("payments", "rates", "stats")
    )

    def ingest_payments() -> None:
        query = start_payment_ingestion(
            payment_consumer, payment_topic, warehouse, alerts, rule_set
        )
        query.awaitTermination()

    def ingest_rates() -> None:
        start_rate_ingestion(rate_consumer, rate_topic, warehouse).awaitTermination()

    def refresh_stats(batch: MicroBatch) -> None:
        refresh_daily_stats(
            warehouse, now, collect_distinct_days(batch.rows, F.col("day"))
        )

    run_concurrently(spark, ingest_payments, ingest_rates)
    stats_consumer.launch(
        get_affected_days(warehouse, AppendOnlyFolder.stream), refresh_stats
    ).awaitTermination()


def get_affected_days(
    warehouse: Warehouse,
    read: Callable[[AppendOnlyFolder], DataFrame] = AppendOnlyFolder.read,
) -> DataFrame:
    """Return the ``day`` of every payment, anomaly and quote appended on top of the seed data."""
    return union_by_name(
        read(warehouse.additions(table)).select(day_of(table.time_column).alias("day"))
        for table in (PAYMENTS, ANOMALIES, FX_RATES)
    )
