"""Small, continuously updated tables for monitoring the payment and rate streams.

State is one row per hour, partition or currency pair. That is small enough to retain without a
watermark, so late messages are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide.functions.times import SECOND, hour_start, micros_between
from paytide.ingest.decode import valid_payments, filter_valid_rates
from paytide.ingest.rules import DEFAULT_RULES, RuleSet, hits_in_message
from paytide.operators.rows import union_by_name
from paytide.reports.rates import quote_sort_key
from paytide.schemas import RATE, TIMESTAMP, Table
from paytide.sources.topics import Topic
from paytide.streaming.consumer import Consumer, MicroBatch
from paytide.streaming.ingestion import (
    PAYMENT_STREAM,
    RATE_STREAM,
    Counts,
    Report,
    counting_aggregates,
    log_counts,
)

ANOMALY_RATES = Table.of(
    "anomaly_rates",
    key=("hour_start",),
    time="hour_start",
    hour_start=TIMESTAMP,
    n_messages="bigint",
    n_flagged="bigint",
    anomaly_rate="double",
    alert="boolean",
)
LATENCIES = Table.of(
    "latencies",
    key=("msg_partition", "hour_start"),
    time="hour_start",
    msg_partition="int",
    hour_start=TIMESTAMP,
    n_messages="bigint",
    n_slow="bigint",
    min_micros="bigint",
    max_micros="bigint",
    alert="boolean",
)
CURRENT_RATES = Table.of(
    "current_rates",
    key=("base", "quote"),
    base="string",
    quote="string",
    rate=RATE,
    collected_at=TIMESTAMP,
    n_quotes="bigint",
)
COUNTERS = Table.of(
    "counters",
    key=("stream_name",),
    stream_name="string",
    n_read="bigint",
    n_rejected="bigint",
    n_anomalies="bigint",
)


def start_anomaly_rates(
    consumer: Consumer,
    topic: Topic,
    alert_percent: int = 10,
    rule_set: RuleSet = DEFAULT_RULES,
) -> StreamingQuery:
    """Track the hourly share of parseable messages matching a rule; alert above the threshold."""
    readable_df = consumer.payments(topic).filter("readable")
    n_messages = F.count("*")
    n_flagged = F.count_if(hits_in_message(rule_set) > 0)
    hourly_df = readable_df.groupBy(_arrival_hour()).agg(
        n_messages.alias("n_messages"),
        n_flagged.alias("n_flagged"),
        (n_flagged / n_messages).alias("anomaly_rate"),
        (n_flagged * 100 > n_messages * alert_percent).alias("alert"),
    )
    return _start_aggregate_sink(consumer, hourly_df, ANOMALY_RATES)


def start_latencies(
    consumer: Consumer, topic: Topic, slow_micros: int = SECOND
) -> StreamingQuery:
    """Track hourly delivery latency per partition, and alert when most messages are slow."""
    latency = micros_between(F.col("txn_ts"), F.col("received_at"))
    latency_df = valid_payments(consumer.payments(topic)).withColumn("latency", latency)
    n_messages = F.count("*")
    n_slow = F.count_if(F.col("latency") > slow_micros)
    hourly_df = latency_df.groupBy("msg_partition", _arrival_hour()).agg(
        n_messages.alias("n_messages"),
        n_slow.alias("n_slow"),
        F.min("latency").alias("min_micros"),
        F.max("latency").alias("max_micros"),
        (n_slow * 2 > n_messages).alias("alert"),
    )
    return _start_aggregate_sink(consumer, hourly_df, LATENCIES)


def start_current_rates(consumer: Consumer, topic: Topic) -> StreamingQuery:
    """Track the latest rate per currency pair. Out-of-order quotes only increment ``n_quotes``."""
    quotes_df = filter_valid_rates(consumer.rates(topic)).dropna(
        subset=["base", "quote"]
    )
    latest_df = quotes_df.groupBy("base", "quote").agg(
        F.max(quote_sort_key()).alias("newest"), F.count("*").alias("n_quotes")
    )
    return _start_aggregate_sink(
        consumer,
        latest_df.select("base", "quote", "newest.*", "n_quotes"),
        CURRENT_RATES,
    )


def start_counters(
    consumer: Consumer,
    payment_topic: Topic,
    rate_topic: Topic,
    rule_set: RuleSet = DEFAULT_RULES,
    report: Report = log_counts,
) -> StreamingQuery:
    """Maintain running totals for both streams and report them after each batch."""
    sources = {
        PAYMENT_STREAM: (consumer.payments(payment_topic), hits_in_message(rule_set)),
        RATE_STREAM: (consumer.rates(rate_topic), F.lit(0)),
    }
    messages_df = union_by_name(
        decoded_df.select(
            F.lit(name).alias("stream_name"), "reason", n_hits.alias("n_hits")
        )
        for name, (decoded_df, n_hits) in sources.items()
    )
    totals_df = messages_df.groupBy("stream_name").agg(
        *counting_aggregates(F.col("n_hits"))
    )

    def process_batch(batch: MicroBatch) -> None:
        consumer.keyed_table(COUNTERS).replace(batch.rows, batch.number)
        for row in batch.rows.take(len(sources)):
            report(Counts(*row))

    return consumer.launch(totals_df, process_batch, mode="complete")


def read_counters(consumer: Consumer) -> DataFrame:
    """Read the totals for both streams, filling in zeros for a stream with no messages."""
    stream_names = F.explode(F.lit([PAYMENT_STREAM, RATE_STREAM])).alias("stream_name")
    streams_df = consumer.spark.range(1, numPartitions=1).select(stream_names)
    return streams_df.join(
        consumer.keyed_table(COUNTERS).read(), "stream_name", "left"
    ).fillna(0)


def _arrival_hour() -> Column:
    return hour_start(F.col("received_at")).alias("hour_start")


def _start_aggregate_sink(
    consumer: Consumer, aggregated_df: DataFrame, table: Table
) -> StreamingQuery:
    """Upsert an hourly table's changed rows, or overwrite a table that has no time column."""
    sink = consumer.keyed_table(table)
    write, mode = (
        (sink.upsert, "update") if table.time_column else (sink.replace, "complete")
    )
    return consumer.launch(
        aggregated_df, lambda batch: write(batch.rows, batch.number), mode
    )
