"""Arithmetic, parsing and formatting for timezone-naive timestamps.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert naive values through the session time
zone, which shifts them around DST transitions. These helpers are independent of that time zone.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytide.schemas import TIMESTAMP

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_WHOLE_SECOND_WIDTH = len("YYYY-MM-DDTHH:MM:SS")
_MICROSECOND_WIDTH = len("YYYY-MM-DDTHH:MM:SS.ffffff")


def timestamp(value: date | datetime) -> Column:
    """Return a timezone-naive timestamp literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast(TIMESTAMP)


def date_literal(day: date) -> Column:
    """Return a date literal. The calendar ``lit`` uses shifts or rejects some dates before 1583."""
    return F.lit(day.isoformat()).cast("date")


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the week start date (Monday) of a timestamp column."""
    return F.trunc(day_of(column), "week")


def is_on_days_with_pushdown(column: str, days: Collection[date]) -> Column:
    """Return whether a timestamp falls on one of ``days``, with a range predicate for pushdown."""
    if not days:
        return F.lit(False)
    start = timestamp(min(days))
    end = timestamp(max(days)) + timedelta(days=1)
    return (F.col(column) >= start) & (F.col(column) < end) & is_on_days(column, days)


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Return whether a date or timestamp falls on one of ``days``, using a single set lookup."""
    epoch_days = ", ".join(str((day - _EPOCH.date()).days) for day in days)
    return (
        F.expr(f"unix_date(CAST(`{column}` AS date)) IN ({epoch_days})")
        if days
        else F.lit(False)
    )


def expand_days(days: Iterable[date], span: timedelta) -> set[date]:
    """Extend ``days`` by ``span`` (backwards if negative), including partially covered days."""
    span_days = span / timedelta(days=1)
    offsets = range(min(math.floor(span_days), 0), max(math.ceil(span_days), 0) + 1)
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast(TIMESTAMP) + F.make_dt_interval(hours=F.hour(ts))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * SECOND).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return micros_between(timestamp(_EPOCH), ts)


def time_bucket(ts: Column, width_micros: int) -> Column:
    """Return the start of the fixed-width bucket containing ``ts``, in epoch microseconds."""
    micros = epoch_micros(ts)
    return micros - F.pmod(micros, F.lit(width_micros))


def parse_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]``. Returns null for other formats or invalid times."""
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast(TIMESTAMP))


def format_iso(ts: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, with six fractional digits unless they are all zero."""
    text = F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))
    has_fraction = F.length(text) > _WHOLE_SECOND_WIDTH
    return F.when(has_fraction, F.rpad(text, _MICROSECOND_WIDTH, "0")).otherwise(text)
