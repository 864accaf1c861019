"""Payment distribution reports: distinct clients, amount quantiles and ingestion latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.functions.numbers import from_cents, sum_where, to_cents
from paytide.functions.times import day_of, micros_between
from paytide.operators.quantiles import percentile_position, get_values_at_positions
from paytide.reports.payments import is_stored_late

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The quantile rank error is at most 1 / _QUANTILE_ACCURACY of the group's row count.
_QUANTILE_ACCURACY = 2_000


def estimate_active_clients(payments: DataFrame) -> DataFrame:
    """Estimate distinct clients per day and over the seven-day window ending on that day.

    Each day is aggregated into a HyperLogLog sketch, and the window unions the daily sketches.
    """
    # Sketches ignore empty strings, so hash the id first.
    client_hash = F.when(F.col("client_id").isNotNull(), F.xxhash64("client_id"))
    daily = payments.groupBy(day_of("txn_ts").alias("day")).agg(
        F.count("*").alias("n_payments"),
        F.hll_sketch_agg(client_hash, _SKETCH_BITS).alias("clients"),
    )
    window_7d = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "n_payments",
        F.hll_sketch_estimate("clients").alias("clients_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(window_7d)).alias(
            "clients_7d"
        ),
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts by country and method."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantile_cents = F.percentile_approx(
        to_cents(F.col("amount")), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    aggregated = payments.groupBy("country", "method").agg(
        F.count("*").alias("n_payments"), quantile_cents.alias("cents")
    )
    amounts = {
        name: from_cents(F.col("cents")[index]) for index, name in enumerate(quantiles)
    }
    return aggregated.withColumns(amounts).drop("cents")


def profile_late_arrivals(payments: DataFrame) -> DataFrame:
    """Summarize payment ingestion latency per day, with exact percentiles."""
    with_delay = payments.withColumns(
        {
            "day": day_of("txn_ts"),
            "delay": micros_between(F.col("txn_ts"), F.col("created_at")),
        }
    )
    delay = F.col("delay")
    daily = with_delay.groupBy("day").agg(
        F.count("*").alias("n_payments"),
        F.count_if(delay.isNull()).alias("n_unknown"),
        F.count_if(delay < 0).alias("n_early"),
        F.count_if(is_stored_late()).alias("n_next_day"),
        sum_where(is_stored_late(), F.col("amount")).alias("next_day_amount"),
        F.max(delay).alias("max_micros"),
    )
    positions = {
        "p50_micros": percentile_position(50),
        "p99_micros": percentile_position(99),
    }
    profile = daily.join(
        get_values_at_positions(with_delay, ["day"], delay, positions), "day", "left"
    )
    return profile.select(*daily.columns[:-1], *positions, "max_micros")
