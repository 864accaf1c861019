"""Decode raw messages into typed rows, in both batch and streaming jobs.

Malformed messages are never dropped and cannot fail a job. Each output row has a ``reason``,
which is null for a valid message and otherwise names its first validation failure.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.domain import USD, XOF
from paytide.functions import json
from paytide.functions.fields import (
    any_of,
    external_names,
    first_failure_reason,
    exceeds_max_length,
)
from paytide.functions.numbers import parse_decimal
from paytide.functions.times import parse_iso
from paytide.operators.rows import compute_once
from paytide.schemas import (
    ARRIVAL_ORDER,
    FX_RATES,
    MESSAGE_LOG,
    MONEY,
    PAYMENTS,
    RATE,
    Field,
)

PAYMENT_FIELDS = PAYMENTS.without("created_at")
PAYMENT_COLUMNS = [field.name for field in PAYMENT_FIELDS]

RATE_FIELDS = tuple(
    replace(field, external_name="timestamp") if field.name == "collected_at" else field
    for field in FX_RATES.fields
)

# Defaults for keys missing from a rate message. They do not apply to explicit nulls.
_RATE_DEFAULTS = {"base": XOF, "quote": USD, "source": "Kafka"}

_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def decode_payments(messages: DataFrame) -> DataFrame:
    """Add the ten payment columns, ``sent_amount``, ``readable`` and ``reason`` to each message.

    ``amount`` is rounded for storage, and ``sent_amount`` is not. A message is ``readable`` if it
    has an ID and a numeric amount, which is enough for anomaly detection even if it is rejected.
    """
    body = _MessageBody(PAYMENT_FIELDS, number="amount")
    parsed_df = body.parse(messages)
    raw_amount = F.when(F.col("body.is_number"), body["amount"])
    values = {name: body[name] for name in PAYMENT_COLUMNS} | {
        "amount": parse_decimal(raw_amount, MONEY),
        "txn_ts": parse_iso(body["txn_ts"]),
        "sent_amount": raw_amount.try_cast("double"),
    }
    missing_field_checks = [
        *(
            body[name].isNull()
            for name in ("transaction_id", "amount", "method", "txn_ts")
        ),
        *(body.lacks(name) for name in ("currency", "status")),
    ]
    reason = first_failure_reason(
        bad_json=F.col("body").isNull(),
        missing_field=any_of(missing_field_checks),
        bad_amount=F.col("amount").isNull(),
        bad_time=F.col("txn_ts").isNull(),
        too_long=exceeds_max_length(PAYMENT_FIELDS),
    )
    is_readable = F.col("transaction_id").isNotNull() & F.col("sent_amount").isNotNull()
    decoded_df = compute_once(parsed_df, parsed_df.columns, **values)
    return decoded_df.withColumns({"readable": is_readable, "reason": reason}).drop(
        "body"
    )


def decode_rates(messages: DataFrame) -> DataFrame:
    """Add the five FX rate columns and ``reason``. A missing timestamp defaults to arrival time."""
    body = _MessageBody(RATE_FIELDS, number="rate")
    parsed_df = body.parse(messages)
    raw_rate = body["rate"]
    values = {name: body[name] for name in FX_RATES.columns} | {
        "rate": F.when(raw_rate.rlike(_NUMBER_PATTERN), parse_decimal(raw_rate, RATE)),
        "collected_at": parse_iso(body["collected_at"]),
    }
    for name, default in (
        _RATE_DEFAULTS | {"collected_at": F.col("received_at")}
    ).items():
        values[name] = F.when(body.lacks(name), default).otherwise(values[name])
    has_null_time = F.col("collected_at").isNull() & body["collected_at"].isNull()
    reason = first_failure_reason(
        bad_json=F.col("body").isNull(),
        missing_field=raw_rate.isNull() | has_null_time,
        bad_rate=F.col("rate").isNull(),
        bad_time=F.col("collected_at").isNull(),
        too_long=exceeds_max_length(RATE_FIELDS),
    )
    return (
        compute_once(parsed_df, parsed_df.columns, **values)
        .withColumn("reason", reason)
        .drop("body")
    )


def is_valid() -> Column:
    """Return whether a decoded message passed validation."""
    return F.col("reason").isNull()


def clear_valid_message_text(decoded: DataFrame) -> DataFrame:
    """Null out valid messages' raw text to halve the cached size. Only rejected rows need it."""
    return decoded.withColumn("msg_value", F.when(~is_valid(), F.col("msg_value")))


def valid_payments(decoded: DataFrame) -> DataFrame:
    """Return valid payments with their arrival-order columns, without deduplicating resends."""
    return decoded.filter(is_valid()).select(*ARRIVAL_ORDER, *PAYMENT_COLUMNS)


def filter_valid_rates(decoded: DataFrame) -> DataFrame:
    """Return valid FX rates with their arrival-order columns."""
    return decoded.filter(is_valid()).select(*ARRIVAL_ORDER, *FX_RATES.columns)


class _MessageBody:
    """Accessor for the JSON payload of one message type, keyed by internal column name.

    Values are read as strings. ``body.is_number`` indicates whether ``number`` was sent unquoted.
    """

    def __init__(self, fields: tuple[Field, ...], number: str) -> None:
        self._keys = external_names(fields)
        self._number_key = self._keys[number]

    def parse(self, messages: DataFrame) -> DataFrame:
        """Add ``body``, which the other methods read. It is null unless the text is an object."""
        body = json.parse_object(
            F.col("msg_value"), list(self._keys.values()), self._number_key
        )
        return compute_once(messages, MESSAGE_LOG.columns, body=body)

    def lacks(self, name: str) -> Column:
        """Return whether a key is missing, as opposed to explicitly null."""
        return json.is_key_missing(F.col("msg_value"), F.col("body"), self._keys[name])

    def __getitem__(self, name: str) -> Column:
        return F.col("body")[self._keys[name]]
