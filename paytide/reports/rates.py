"""Exchange-rate reports and currency conversion for payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.domain import FALLBACK_RATE, USD, XOF
from paytide.functions.numbers import exact_mean, zero_if_null
from paytide.functions.times import HOUR, day_of, micros_between, time_bucket
from paytide.operators.asof import join_as_of
from paytide.operators.joins import join_lookup
from paytide.operators.quantiles import compute_exact_medians
from paytide.operators.sequences import get_latest_rows, get_top_rows
from paytide.runtime import materialize
from paytide.schemas import RATE

# Scale rates to integers, with an extra factor of 2 so that the median is also an integer.
_RATE_SCALE_FACTOR = 2_000_000


def filter_currency_pair(
    rates: DataFrame, base: str = XOF, quote: str = USD
) -> DataFrame:
    """Return the quotes for one currency pair."""
    return rates.filter((F.col("base") == base) & (F.col("quote") == quote))


def quote_sort_key() -> Column:
    """Return a struct that orders quotes by time. On ties, the highest rate sorts last."""
    return F.struct("collected_at", "rate")


def get_latest_rate(
    rates: DataFrame,
    base: str = XOF,
    quote: str = USD,
    fallback: Decimal = FALLBACK_RATE,
) -> DataFrame:
    """Return one row with a pair's latest rate, regardless of age, or ``fallback`` if unquoted."""
    latest_quote = F.max(quote_sort_key())
    return filter_currency_pair(rates, base, quote).agg(
        F.coalesce(latest_quote["rate"], F.lit(fallback).cast(RATE)).alias("rate"),
        latest_quote["collected_at"].alias("collected_at"),
        latest_quote.isNull().alias("is_default"),
    )


def recent_rates(rates: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` quotes across all currency pairs."""
    return get_latest_rows(
        rates.select("collected_at", "rate", "source"), n, "collected_at"
    )


def compute_daily_mean_rates(rates: DataFrame) -> DataFrame:
    """Compute the daily ``mean_rate`` across all currency pairs, as an unrounded decimal."""
    by_day = rates.groupBy(day_of("collected_at").alias("day"))
    return by_day.agg(
        F.count("*").alias("n_quotes"), exact_mean("rate").alias("mean_rate")
    )


def daily_mean_rate(rates: DataFrame) -> DataFrame:
    """Return the mean rate for each day with quotes, oldest first."""
    return (
        compute_daily_mean_rates(rates)
        .select("day", F.col("mean_rate").cast("double"))
        .orderBy("day")
    )


def last_daily_rates(rates: DataFrame, n: int = 5) -> DataFrame:
    """Return the mean rate for each of the last ``n`` days with quotes, oldest first."""
    return get_top_rows(
        daily_mean_rate(rates).orderBy(F.desc("day")).limit(n), n, ["day"]
    )


def compute_daily_candles(rates: DataFrame) -> DataFrame:
    """Compute daily OHLC candles per currency pair, with the change from the previous close."""
    by_day = rates.dropna(subset=["base", "quote"]).groupBy(
        "base", "quote", day_of("collected_at").alias("day")
    )
    candles = by_day.agg(
        F.min(quote_sort_key())["rate"].alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        F.max(quote_sort_key())["rate"].alias("close_rate"),
        F.count("*").alias("n_quotes"),
    )
    previous_close = F.lag("close_rate").over(
        Window.partitionBy("base", "quote").orderBy("day")
    )
    return candles.withColumn("close_change", F.col("close_rate") - previous_close)


def find_suspect_quotes(rates: DataFrame, tolerance_percent: int = 20) -> DataFrame:
    """Find quotes that deviate from their pair's exact daily median by more than the tolerance.

    Pricing uses the latest quote as is, so one zero or tenfold rate can reprice the whole catalog.
    """
    keys = ["base", "quote", "day"]
    quotes = rates.withColumn("day", day_of("collected_at")).dropna(subset=keys)
    scaled_rate = (F.col("rate") * _RATE_SCALE_FACTOR).cast("bigint")
    scaled_median = F.col("median")
    median_rate = (scaled_median.cast("decimal(20,0)") / _RATE_SCALE_FACTOR).cast(
        "decimal(11,7)"
    )
    return (
        join_lookup(
            quotes, materialize(compute_exact_medians(quotes, keys, scaled_rate)), keys
        )
        .filter(
            F.abs(scaled_rate - scaled_median) * 100
            > F.abs(scaled_median) * tolerance_percent
        )
        .select(*rates.columns, median_rate.alias("median_rate"))
    )


def with_effective_rate(payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``rate`` and ``rate_at`` from one pair's latest quote as of each transaction time."""
    rate_history = quotes.select("collected_at", "rate")
    joined = join_as_of(
        payments, "txn_ts", "transaction_id", rate_history, "collected_at"
    )
    rate_cols = {"rate": F.col("as_of.rate"), "rate_at": F.col("as_of.collected_at")}
    return joined.withColumns(rate_cols).drop("as_of")


def usd_amount() -> Column:
    """Return the exact product of ``amount`` and ``rate``, rounded half away from zero to cents."""
    return (F.col("amount") * F.col("rate")).cast("decimal(20,2)")


def payments_in_usd(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Return all payments, converting XOF amounts to USD at the rate as of transaction time."""
    payment_amounts = payments.select("transaction_id", "txn_ts", "currency", "amount")
    is_xof = F.col("currency") == XOF
    rate_cols = {
        "rate": F.when(is_xof, F.coalesce("rate", F.lit(FALLBACK_RATE).cast(RATE))),
        "rate_at": F.when(is_xof, F.col("rate_at")),
    }
    with_rates = with_effective_rate(
        payment_amounts, filter_currency_pair(rates)
    ).withColumns(rate_cols)
    return with_rates.withColumn("amount_usd", usd_amount())


def find_rate_feed_gaps(
    rates: DataFrame, payments: DataFrame, max_gap_micros: int = HOUR
) -> DataFrame:
    """Find XOF to USD feed gaps longer than ``max_gap_micros``, with payment totals for each."""
    gaps = materialize(_find_quote_gaps(filter_currency_pair(rates), max_gap_micros))
    # Collect the gaps that overlap each day. Only a few fit in a day, so the arrays stay small.
    gaps_by_day = (
        gaps.withColumn(
            "day", F.explode(F.sequence(day_of("gap_start"), day_of("gap_end")))
        )
        .groupBy("day")
        .agg(F.collect_list(F.struct("gap_start", "gap_end")).alias("gaps"))
    )
    payments_with_day = payments.select(
        "txn_ts", "amount", day_of("txn_ts").alias("day")
    )
    gap_totals = (
        join_lookup(payments_with_day, gaps_by_day, ["day"], "inner")
        .select("txn_ts", "amount", F.inline("gaps"))
        .filter(
            (F.col("txn_ts") > F.col("gap_start"))
            & (F.col("txn_ts") < F.col("gap_end"))
        )
        .groupBy("gap_start")
        .agg(F.count("*").alias("n_payments"), F.sum("amount").alias("total_amount"))
    )
    zero_filled_cols = {
        name: zero_if_null(name) for name in ("n_payments", "total_amount")
    }
    return gaps.join(gap_totals, "gap_start", "left").withColumns(zero_filled_cols)


def _find_quote_gaps(quotes: DataFrame, max_gap_micros: int) -> DataFrame:
    """Find gaps longer than ``max_gap_micros`` between consecutive quotes.

    Such a gap cannot fit inside a time bucket of that width, so only the first and last quote of
    each bucket are compared.
    """
    buckets = quotes.groupBy(
        time_bucket(F.col("collected_at"), max_gap_micros).alias("slot")
    ).agg(F.min("collected_at").alias("first"), F.max("collected_at").alias("last"))
    candidate_gaps = buckets.select(
        F.lag("last").over(Window.orderBy("slot")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    gap_micros = micros_between(F.col("gap_start"), F.col("gap_end"))
    return candidate_gaps.withColumn("gap_micros", gap_micros).filter(
        F.col("gap_micros") > max_gap_micros
    )
