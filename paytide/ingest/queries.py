"""Predefined message queries over a directory of tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import trial
from paytide.functions.fields import external_ddl, from_external
from paytide.ingest import audit, quality
from paytide.ingest.decode import (
    PAYMENT_FIELDS,
    decode_payments,
    decode_rates,
    valid_payments,
    filter_valid_rates,
)
from paytide.runtime import materialize
from paytide.schemas import FX_RATES, PAYMENT_MESSAGES, PAYMENTS, TIMESTAMP, Field
from paytide.sources.warehouse import read_table_repartitioned, read_table


def typed_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payment messages as typed rows, including resends."""
    return valid_payments(
        decode_payments(trial.get_payment_topic(spark, data_dir).read())
    )


def typed_rate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rate messages as typed rows, with defaults for missing keys."""
    return filter_valid_rates(
        decode_rates(trial.get_rate_topic(spark, data_dir).read())
    )


def payment_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checked and failed incoming payments per day and quality check."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    quality.run_quality_checks(
        trial.get_payment_topic(spark, data_dir).read(), warehouse
    )
    return warehouse.read(quality.QUALITY_SUMMARY)


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that were resent with a different payload."""
    return audit.find_conflicting_resends(typed_payment_messages(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client keys that account for at least 0.1% of the payment log."""
    return audit.find_hot_keys(read_table(spark, data_dir, PAYMENT_MESSAGES))


def _select_reject_columns(rejects: DataFrame) -> DataFrame:
    return rejects.select("msg_partition", "msg_offset", "reason", "msg_value")


def _select_decoded_values(messages: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Select messages and their decoded values, keeping the timestamp as its raw string."""
    output_fields = [
        (
            replace(field, name="time_text", type="string")
            if field.type == TIMESTAMP
            else field
        )
        for field in fields
    ]
    parsed = messages.withColumn(
        "body", F.from_json("msg_value", external_ddl(output_fields))
    )
    return parsed.select(
        "msg_key", "msg_value", *from_external(output_fields, F.col("body"))
    )
