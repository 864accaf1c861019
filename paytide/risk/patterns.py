"""Per-client payment pattern detection. All analyses handle skew from high-volume clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.domain import FAILED, SUCCESS
from paytide.functions.numbers import zero_if_null
from paytide.functions.times import DAY, HOUR, MINUTE, epoch_micros, micros_between
from paytide.operators.joins import join_lookup
from paytide.operators.quantiles import compute_exact_medians
from paytide.operators.sequences import RunningAggregate, Timeline, with_previous_row
from paytide.operators.skew import HotKeys
from paytide.reports.payments import filter_known_clients, filter_successful
from paytide.runtime import materialize
from paytide.schemas import TOTAL

# Scale amounts to quarter cents so that the median absolute deviation (MAD) is an integer.
_AMOUNT_SCALE_FACTOR = 400


def client_velocity(payments: DataFrame) -> DataFrame:
    """Compute the client's trailing 1-hour and 24-hour counts and 24-hour spend at each payment."""
    output_cols = ["transaction_id", "client_id", "txn_ts"]
    txn_micros = epoch_micros(F.col("txn_ts"))
    one = F.lit(1)
    amount = F.col("amount")
    running_totals = Timeline(["client_id"], txn_micros, "transaction_id").accumulate(
        filter_known_clients(payments).select(*output_cols, "amount"),
        {
            "n_now": RunningAggregate(F.sum, one),
            "n_hour_ago": RunningAggregate(F.sum, one, HOUR),
            "n_day_ago": RunningAggregate(F.sum, one, DAY),
            "paid_now": RunningAggregate(F.sum, amount),
            "paid_day_ago": RunningAggregate(F.sum, amount, DAY),
            "previous": RunningAggregate(F.max, F.col("txn_ts"), lag=1),
        },
    )
    return running_totals.select(
        *output_cols,
        (F.col("n_now") - zero_if_null("n_hour_ago")).alias("n_1h"),
        (F.col("n_now") - zero_if_null("n_day_ago")).alias("n_24h"),
        (F.col("paid_now") - zero_if_null("paid_day_ago"))
        .cast(TOTAL)
        .alias("amount_24h"),
        micros_between(F.col("previous"), F.col("txn_ts")).alias(
            "micros_since_previous"
        ),
    )


def double_charges(payments: DataFrame, max_gap_micros: int = 2 * MINUTE) -> DataFrame:
    """Find successful payments repeating a client, product and amount within ``max_gap_micros``."""
    purchase_keys = ["client_id", "product_id", "amount"]
    charges = (
        filter_successful(payments)
        .select("transaction_id", *purchase_keys, "txn_ts")
        .dropna()
    )
    return (
        with_previous_row(charges, purchase_keys, ["txn_ts", "transaction_id"])
        .select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_id"),
            *purchase_keys,
            "txn_ts",
            micros_between(F.col("previous.txn_ts"), F.col("txn_ts")).alias(
                "gap_micros"
            ),
        )
        .filter(F.col("gap_micros") <= max_gap_micros)
    )


def failed_payment_recovery(
    payments: DataFrame, max_wait_micros: int = 30 * MINUTE
) -> DataFrame:
    """Match each failed payment to the next successful one for the same client and product.

    The recovery columns are null if there is no match within ``max_wait_micros``.
    """
    output_cols = ["transaction_id", "method", "amount", "txn_ts"]
    purchase_keys = ["client_id", "product_id"]
    finalized = payments.filter(F.col("status").isin(FAILED, SUCCESS))
    attempts = finalized.select(*output_cols, *purchase_keys, "status")
    has_purchase_keys = F.col("client_id").isNotNull() & F.col("product_id").isNotNull()
    is_candidate = has_purchase_keys & (F.col("status") == SUCCESS)
    recovery_candidate = F.when(
        is_candidate, F.struct("txn_ts", "transaction_id", "method")
    )
    # In reverse chronological order, the running minimum is the next successful payment.
    reverse_timeline = Timeline(
        purchase_keys, -epoch_micros(F.col("txn_ts")), "transaction_id"
    )
    failures = reverse_timeline.accumulate(
        attempts,
        {"next": RunningAggregate(F.min, recovery_candidate, lag=1)},
        wanted=F.col("status") == FAILED,
    )

    wait_micros = micros_between(F.col("txn_ts"), F.col("next.txn_ts"))
    recovery_exprs = {
        "recovery_id": F.col("next.transaction_id"),
        "recovery_method": F.col("next.method"),
        "wait_micros": wait_micros,
    }
    recovery_cols = (
        F.when(wait_micros <= max_wait_micros, expr).alias(name)
        for name, expr in recovery_exprs.items()
    )
    return failures.select(*output_cols, *recovery_cols)


def client_amount_outliers(
    payments: DataFrame, min_payments: int = 10, min_score: int = 5
) -> DataFrame:
    """Find payments more than ``min_score`` MADs above their client's median amount."""
    amounts = filter_known_clients(payments).select(
        "transaction_id",
        "client_id",
        "amount",
        (F.col("amount") * _AMOUNT_SCALE_FACTOR).cast("bigint").alias("units"),
    )
    with_stats = HotKeys.of(amounts, ["client_id"]).route(
        amounts, _with_mad_by_sorting, _with_mad_by_histogram
    )
    deviation = F.col("units") - F.col("centre")
    mad = F.col("spread")

    def to_francs(col_name: str) -> Column:
        return (F.col(col_name).cast("decimal(20,0)") / _AMOUNT_SCALE_FACTOR).cast(
            "decimal(18,4)"
        )

    is_outlier = (
        (F.col("n") >= min_payments) & (mad > 0) & (deviation > mad * min_score)
    )
    return with_stats.filter(is_outlier).select(
        "transaction_id",
        "client_id",
        "amount",
        to_francs("centre").alias("median_amount"),
        to_francs("spread").alias("median_deviation"),
        F.try_divide(deviation, mad).alias("score"),
    )


def _absolute_deviation() -> Column:
    return F.abs(F.col("units") - F.col("centre"))


def _with_mad_by_sorting(amounts: DataFrame) -> DataFrame:
    """Add each client's count (``n``), median (``centre``) and MAD (``spread``) using windows."""
    client_window = Window.partitionBy("client_id")

    def with_median(df: DataFrame, output_col: str, value: Column) -> DataFrame:
        ranked = df.withColumn(
            "rank", F.row_number().over(client_window.orderBy(value))
        )
        middle_value = F.when((F.col("rank") * 2 - F.col("n")).between(0, 2), value)
        median = F.shiftright(
            F.min(middle_value).over(client_window)
            + F.max(middle_value).over(client_window),
            1,
        )
        return ranked.withColumn(output_col, median).drop("rank")

    amounts_with_count = amounts.withColumn("n", F.count("*").over(client_window))
    amounts_with_median = with_median(amounts_with_count, "centre", F.col("units"))
    return with_median(amounts_with_median, "spread", _absolute_deviation())


def _with_mad_by_histogram(amounts: DataFrame) -> DataFrame:
    """Add the same columns as ``_with_mad_by_sorting``, for clients of any payment volume."""

    def with_median(df: DataFrame, output_col: str, value: Column) -> DataFrame:
        medians = compute_exact_medians(df, ["client_id"], value).withColumnRenamed(
            "median", output_col
        )
        return join_lookup(df.drop("n"), materialize(medians), ["client_id"])

    # The input is read five times, so materialize it to avoid rescanning all payments each time.
    amounts_with_median = with_median(materialize(amounts), "centre", F.col("units"))
    return with_median(amounts_with_median, "spread", _absolute_deviation())
