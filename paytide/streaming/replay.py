"""Replay the payment log and reconcile it with the stored payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide.ingest.decode import PAYMENT_COLUMNS, PAYMENT_FIELDS
from paytide.schemas import MESSAGE_LOG, PAYMENTS, Table
from paytide.sources.topics import Topic
from paytide.streaming.consumer import Consumer
from paytide.streaming.dedup import first_payments

REPLAYED_PAYMENTS = Table(
    "replayed", MESSAGE_LOG.pick("msg_partition", "msg_offset") + PAYMENT_FIELDS
)

_VALUE_COLUMNS = [column for column in PAYMENT_COLUMNS if column not in PAYMENTS.key]


def start_replay(consumer: Consumer, topic: Topic) -> StreamingQuery:
    """Write the first valid message for each transaction, without reading the stored payments.

    Use a dedicated consumer whose ``start`` is the position to replay from. Nothing is written
    outside the consumer's folder.
    """
    replay_table = consumer.append_table(REPLAYED_PAYMENTS)
    return consumer.launch(
        first_payments(consumer.payments(topic), _VALUE_COLUMNS),
        lambda batch: replay_table.append(batch.rows, batch.name),
        large_state=True,
    )


def audit_replay(consumer: Consumer, payments_df: DataFrame) -> DataFrame:
    """Label each replayed transaction ``same``, ``different`` or ``missing`` in ``payments_df``."""
    value_struct = F.struct(*_VALUE_COLUMNS)
    outcome = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("stored") == value_struct, "same")
        .otherwise("different")
    )
    stored_df = payments_df.select(*PAYMENTS.key, value_struct.alias("stored"))
    joined_df = (
        consumer.append_table(REPLAYED_PAYMENTS)
        .read()
        .join(stored_df, list(PAYMENTS.key), "left")
    )
    output_columns = (
        "transaction_id",
        "msg_partition",
        "msg_offset",
        "amount",
        "txn_ts",
    )
    return joined_df.select(*output_columns, outcome.alias("outcome"))
