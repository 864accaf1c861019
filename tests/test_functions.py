"""Tests for column expressions, compared with results computed in plain Python."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paytide.functions import crypto, numbers, times
from paytide.schemas import MONEY, TIMESTAMP, Table
from tests.awkward import DST_GAP_TIME, EDGE_CASE_STRINGS
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_rows, collect_values

TIMESTAMPS_TABLE = Table.of("moments", moment=TIMESTAMP)
EPOCH = datetime(1970, 1, 1)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=30, max_size=60))
def test_time_functions_ignore_session_time_zone(spark, timestamps):
    timestamps = [
        *timestamps,
        DST_GAP_TIME,
        datetime(2023, 11, 5, 1, 30),
        EPOCH - timedelta.resolution,
    ]
    ts_col = F.col("moment")
    result_df = make_df(
        spark, TIMESTAMPS_TABLE, [{"moment": value} for value in timestamps]
    ).select(
        times.epoch_micros(ts_col).alias("micros"),
        times.hour_start(ts_col).alias("hour"),
        times.time_bucket(ts_col, times.HOUR).alias("slot"),
        times.format_iso(ts_col).alias("text"),
        times.parse_iso(times.format_iso(ts_col)).alias("parsed"),
    )
    for value, row in zip(timestamps, collect_rows(result_df), strict=True):
        hour = value.replace(minute=0, second=0, microsecond=0)
        assert row == {
            "micros": (value - EPOCH) // timedelta.resolution,
            "hour": hour,
            "slot": (hour - EPOCH) // timedelta.resolution,
            "text": value.isoformat(),
            "parsed": value,
        }


def test_day_filter_keeps_only_requested_days(spark):
    midnights = [datetime(2024, 3, day) for day in range(8, 14)]
    timestamps = midnights + [midnight - timedelta.resolution for midnight in midnights]
    df = make_df(spark, TIMESTAMPS_TABLE, [{"moment": value} for value in timestamps])
    days = [date(2024, 3, 12), date(2024, 3, 10)]
    actual = collect_values(
        df.filter(times.is_on_days_with_pushdown("moment", days)), "moment"
    )
    assert actual == [value for value in timestamps if value.date() in days]
    assert df.filter(times.is_on_days_with_pushdown("moment", [])).isEmpty()


def test_exact_mean_is_rounded_only_once(spark):
    amounts_df = spark.range(20_001).select(
        ((F.col("id") % 2) / 100).cast(MONEY).alias("amount")
    )
    assert amounts_df.agg(numbers.exact_mean("amount").cast(MONEY)).first()[
        0
    ] == Decimal("0.00")


def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark):
    key = crypto.derive_key("made up for the test", "tokens")
    texts_df = make_df(
        spark,
        Table.of("texts", text="string"),
        [{"text": t} for t in [*EDGE_CASE_STRINGS, None]],
    )
    result_df = texts_df.select(
        crypto.hmac_sha256(spark, key, F.col("text")).alias("token")
    )
    expected = [
        hmac.new(key, text.encode(), hashlib.sha256).hexdigest()
        for text in EDGE_CASE_STRINGS
    ]
    assert collect_values(result_df, "token") == [*expected, None]
    assert (
        bytes(byte ^ 0x36 for byte in key[:8]).hex()
        not in get_physical_plan(result_df).lower()
    )


def test_derive_key_rejects_empty_secret():
    with pytest.raises(ValueError):
        crypto.derive_key("", "tokens")
