"""Predefined streaming jobs that run against a data directory.

Each job consumes the full message log as a stream and returns its output table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import trial
from paytide.functions.fields import external_ddl, from_external
from paytide.ingest.decode import decode_payments
from paytide.runtime import run_concurrently, new_scratch_path
from paytide.schemas import ANOMALIES, FX_RATES, PAYMENT_REVIEWS, PAYMENTS
from paytide.sources.warehouse import read_table, read_tables
from paytide.streaming import conversion, monitors, replay, sessions, totals


def payment_stream_replay(
    spark: SparkSession, data_dir: str, start: datetime = trial.REPLAY_START
) -> DataFrame:
    """Replay the payment log from ``start`` and reconcile it with the stored payments."""
    consumer = trial.create_consumer(spark, start)
    topic = trial.get_payment_topic(spark, data_dir)
    replay.start_replay(consumer, topic).awaitTermination()
    return replay.audit_replay(consumer, read_table(spark, data_dir, PAYMENTS))


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages read, messages rejected and anomalies for both streams."""
    consumer = trial.create_consumer(spark)
    topics = trial.get_payment_topic(spark, data_dir), trial.get_rate_topic(
        spark, data_dir
    )
    monitors.start_counters(consumer, *topics).awaitTermination()
    return monitors.read_counters(consumer)


def stream_anomaly_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of anomalous messages, with an alert above 10%."""
    consumer = trial.create_consumer(spark)
    monitors.start_anomaly_rates(
        consumer, trial.get_payment_topic(spark, data_dir)
    ).awaitTermination()
    return consumer.keyed_table(monitors.ANOMALY_RATES).read()


def stream_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery latency by partition and hour; alert if most messages take over a second."""
    consumer = trial.create_consumer(spark)
    monitors.start_latencies(
        consumer, trial.get_payment_topic(spark, data_dir)
    ).awaitTermination()
    return consumer.keyed_table(monitors.LATENCIES).read()


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each currency pair."""
    consumer = trial.create_consumer(spark)
    monitors.start_current_rates(
        consumer, trial.get_rate_topic(spark, data_dir)
    ).awaitTermination()
    return consumer.keyed_table(monitors.CURRENT_RATES).read()


def stream_daily_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful streamed payments by day and method, including late arrivals."""
    consumer = trial.create_consumer(spark)
    totals.start_daily_totals(
        consumer, trial.get_payment_topic(spark, data_dir)
    ).awaitTermination()
    return consumer.keyed_table(totals.DAILY_TOTALS).read()


def stream_client_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which a client made at least five payments."""
    consumer = trial.create_consumer(spark)
    totals.start_burst_detection(
        consumer, trial.get_payment_topic(spark, data_dir)
    ).awaitTermination()
    return consumer.keyed_table(totals.BURSTS).read()


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's payments, splitting on inactivity gaps of over 30 minutes."""
    consumer = trial.create_consumer(spark)
    sessions.start_sessions(
        consumer, trial.get_payment_topic(spark, data_dir)
    ).awaitTermination()
    return sessions.read_sessions(consumer)


def stream_usd_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert streamed XOF payments to USD at the latest streamed rate in the prior 24 hours."""
    consumer = trial.create_consumer(spark)
    topics = trial.get_payment_topic(spark, data_dir), trial.get_rate_topic(
        spark, data_dir
    )
    conversion.start_usd_conversion(consumer, *topics).awaitTermination()
    return consumer.keyed_table(conversion.CONVERSIONS).read()
