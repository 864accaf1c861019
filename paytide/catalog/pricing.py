"""Convert catalogue prices to US dollars."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.functions.numbers import from_cents
from paytide.reports.rates import get_latest_rate


def get_pricing_rate(rates: DataFrame) -> Decimal:
    """Collect the latest exchange rate once so that all outputs of a run use the same rate."""
    return get_latest_rate(rates).first().rate


def with_usd_price(records: DataFrame, rate: Decimal) -> DataFrame:
    """Add ``price_usd``, which is null on overflow.

    List prices are defined in floating point, with half-even rounding to the cent: at 0.00167,
    7,500 XOF is 12.52 USD.
    """
    cents = F.rint(F.col("price_xof").cast("double") * float(rate) * 100)
    return records.withColumn("price_usd", from_cents(cents))
