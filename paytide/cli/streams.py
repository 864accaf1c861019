"""Commands that consume and publish messages."""

from __future__ import annotations

import uuid

from paytide.cli.options import CONSUMER_OPTIONS, TOPIC_OPTIONS, Invocation, command
from paytide.ingest import encode, quality
from paytide.plans.ingest_to_stats import run_ingest_to_stats
from paytide.schemas import FX_RATES, PAYMENTS
from paytide.sources.folders import AppendOnlyFolder, KeyedFolder
from paytide.streaming import (
    conversion,
    dedup,
    ingestion,
    monitors,
    replay,
    sessions,
    totals,
)
from paytide.streaming.consumer import Consumer
from paytide.streaming.scoring import SCORED_PAYMENTS, start_fraud_scoring

# Streaming output tables and their storage layouts. Each is stored in its job's progress directory.
STREAM_TABLES = {
    table.name: (table, layout)
    for table, layout in [
        (monitors.ANOMALY_RATES, KeyedFolder),
        (monitors.LATENCIES, KeyedFolder),
        (monitors.CURRENT_RATES, KeyedFolder),
        (monitors.COUNTERS, KeyedFolder),
        (totals.DAILY_TOTALS, KeyedFolder),
        (totals.BURSTS, KeyedFolder),
        (sessions.SESSIONS, KeyedFolder),
        (conversion.CONVERSIONS, KeyedFolder),
        (dedup.PASSED_MESSAGES, AppendOnlyFolder),
        (replay.REPLAYED_PAYMENTS, AppendOnlyFolder),
        (SCORED_PAYMENTS, AppendOnlyFolder),
    ]
}


@command("--payments", "--alerts", "--warehouse", *CONSUMER_OPTIONS, "--rules")
def payment_stream(job: Invocation) -> None:
    """Deduplicate and store streamed payments, log their anomalies and publish alerts."""
    stream_args = (
        job.consumer,
        job.topic("payments"),
        job.warehouse,
        job.topic("alerts"),
    )
    ingestion.start_payment_ingestion(*stream_args, job.args.rules).awaitTermination()


@command("--rates", "--warehouse", *CONSUMER_OPTIONS)
def rate_stream(job: Invocation) -> None:
    """Append streamed quotes to the rate history."""
    rates = job.topic("rates")
    ingestion.start_rate_ingestion(
        job.consumer, rates, job.warehouse
    ).awaitTermination()


@command(
    *(
        "--payments",
        "--rates",
        "--alerts",
        "--warehouse",
        "--progress",
        "--start",
        *TOPIC_OPTIONS,
    ),
    *("--now", "--rules"),
)
def ingest(job: Invocation) -> None:
    """Ingest pending payment and rate messages and refresh statistics for the affected days."""
    topics = map(job.topic, ("payments", "rates", "alerts"))
    args = job.args
    run_ingest_to_stats(
        job.warehouse, *topics, args.progress, job.now, args.rules, args.start
    )


@command("--payments", "--alerts", *CONSUMER_OPTIONS, "--rules")
def alert_stream(job: Invocation) -> None:
    """Publish an alert for every rule match without writing to the warehouse."""
    topics = job.topic("payments"), job.topic("alerts")
    ingestion.start_alerting(job.consumer, *topics, job.args.rules).awaitTermination()


@command("--payments", *CONSUMER_OPTIONS, "--rules")
def watch_anomaly_rates(job: Invocation) -> None:
    """Maintain the anomaly_rates table: the hourly share of anomalous messages."""
    payments = job.topic("payments")
    rules = job.args.rules
    monitors.start_anomaly_rates(
        job.consumer, payments, rule_set=rules
    ).awaitTermination()


@command("--payments", *CONSUMER_OPTIONS)
def watch_latencies(job: Invocation) -> None:
    """Maintain the latencies table: delivery latency by partition and hour."""
    monitors.start_latencies(job.consumer, job.topic("payments")).awaitTermination()


@command("--rates", *CONSUMER_OPTIONS)
def watch_current_rates(job: Invocation) -> None:
    """Maintain the current_rates table: the latest rate for each currency pair."""
    monitors.start_current_rates(job.consumer, job.topic("rates")).awaitTermination()


@command("--payments", "--rates", *CONSUMER_OPTIONS, "--rules")
def watch_counters(job: Invocation) -> None:
    """Maintain and log the counters table: running totals for the payment and rate streams."""
    topics = job.topic("payments"), job.topic("rates")
    monitors.start_counters(job.consumer, *topics, job.args.rules).awaitTermination()


@command("--payments", *CONSUMER_OPTIONS)
def watch_daily_totals(job: Invocation) -> None:
    """Maintain the daily_totals table: successful payments by day and method."""
    totals.start_daily_totals(job.consumer, job.topic("payments")).awaitTermination()


@command("--payments", *CONSUMER_OPTIONS)
def watch_bursts(job: Invocation) -> None:
    """Maintain the bursts table: short windows with many payments by one client."""
    totals.start_burst_detection(job.consumer, job.topic("payments")).awaitTermination()


@command("--payments", *CONSUMER_OPTIONS)
def watch_sessions(job: Invocation) -> None:
    """Maintain the sessions table: each client's periods of activity."""
    sessions.start_sessions(job.consumer, job.topic("payments")).awaitTermination()


@command("--payments", "--rates", *CONSUMER_OPTIONS)
def watch_conversions(job: Invocation) -> None:
    """Maintain the conversions table: payments converted to USD at the latest streamed rate."""
    topics = job.topic("payments"), job.topic("rates")
    conversion.start_usd_conversion(job.consumer, *topics).awaitTermination()


@command("--warehouse", "--model", "--alerts", *CONSUMER_OPTIONS)
def watch_fraud(job: Invocation) -> None:
    """Score payments as they are stored, append to scored_payments, and alert on likely fraud."""
    stream_args = job.consumer, job.warehouse, job.args.model, job.topic("alerts")
    start_fraud_scoring(*stream_args).awaitTermination()


@command("--payments", *CONSUMER_OPTIONS)
def drop_resends(job: Invocation) -> None:
    """Append valid messages to the passed_messages table, deduplicating by id within one hour."""
    dedup.start_bounded_dedup(job.consumer, job.topic("payments")).awaitTermination()


@command("--payments", "--warehouse", *CONSUMER_OPTIONS, "--save")
def replay_log(job: Invocation) -> None:
    """Replay the payment log and report whether each transaction matches the warehouse."""
    replay.start_replay(job.consumer, job.topic("payments")).awaitTermination()
    job.present(replay.audit_replay(job.consumer, job.warehouse.read(PAYMENTS)))


@command("name", "--progress", "--save")
def stream_table(job: Invocation) -> None:
    """Read the current contents of a streaming output table."""
    table, layout = job.named(STREAM_TABLES)
    if table is sessions.SESSIONS:
        job.present(sessions.read_sessions(Consumer(job.spark, job.args.progress)))
    else:
        job.present(layout(job.spark, job.args.progress, table).read())


@command("--payments", "--warehouse", *TOPIC_OPTIONS, "--save")
def check_quality(job: Invocation) -> None:
    """Run the data-quality checks on the payment log."""
    quality.run_quality_checks(job.topic("payments").read(), job.warehouse)
    job.present(job.warehouse.read(quality.QUALITY_SUMMARY))


@command("--payments", "--warehouse", *TOPIC_OPTIONS)
def publish_payments(job: Invocation) -> None:
    """Publish the stored payments as messages."""
    messages = encode.payment_messages(job.warehouse.read(PAYMENTS))
    job.topic("payments").publish(messages, uuid.uuid4().hex)


@command("--rates", "--warehouse", *TOPIC_OPTIONS)
def publish_rates(job: Invocation) -> None:
    """Publish the stored quotes as messages."""
    messages = encode.rate_messages(job.warehouse.read(FX_RATES))
    job.topic("rates").publish(messages, uuid.uuid4().hex)
