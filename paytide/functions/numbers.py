"""Exact money arithmetic and counting aggregates."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytide.schemas import MONEY


def exact_mean(column: str) -> Column:
    """Return the mean of a decimal column, with enough precision to be rounded once correctly.

    ``avg`` keeps only four extra digits, so rounding its result would cause double rounding.
    """
    return F.try_divide(F.sum(column), F.count(column))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over matching rows. Returns 0 if no rows match, and null for empty input."""
    return F.sum(F.when(condition, value).otherwise(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a numeric string as a decimal, rounding half up. Returns null on overflow.

    Near-zero values are replaced with zero first: casting a huge exponent would fail or stall.
    """
    has_exponent = text.contains("e") | text.contains("E")
    is_near_zero = has_exponent & (F.abs(text.try_cast("double")) < 1e-40)
    return F.when(is_near_zero, "0").otherwise(text).try_cast(decimal_type)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an amount. Returns null on overflow."""
    return (cents.try_cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def lookup_map(mapping: Mapping[str, float]) -> Column:
    """Build a map literal from a small mapping of names to numbers."""
    map_column = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return map_column.cast("map<string,double>")
