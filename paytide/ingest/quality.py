"""Daily data-quality checks on incoming payments, including rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.domain import MAIN_METHODS, PHONE_PATTERN, STATUSES, XOF
from paytide.functions.fields import all_failure_reasons, any_of
from paytide.functions.times import day_of
from paytide.ingest.decode import decode_payments
from paytide.operators.joins import join_lookup
from paytide.runtime import cached, materialize
from paytide.schemas import ARRIVAL_ORDER, MESSAGE_LOG, Field, Table
from paytide.sources.warehouse import Warehouse

QUALITY_FAILURES = Table(
    "quality_failures",
    (
        *MESSAGE_LOG.fields,
        Field("transaction_id", "string"),
        Field("failed_checks", "array<string>"),
    ),
)
QUALITY_SUMMARY = Table.of(
    "quality_summary",
    day="date",
    check_name="string",
    n_checked="bigint",
    n_failed="bigint",
)

_UNIQUENESS_CHECK = "id_unique"


def run_quality_checks(messages: DataFrame, warehouse: Warehouse) -> None:
    """Check every readable message, then write the failures and daily counts for each check."""
    checks = _single_message_checks()
    check_names = [*checks, _UNIQUENESS_CHECK]
    readable_df = decode_payments(messages).filter("readable").withColumns(checks)
    with cached(
        readable_df.select(*MESSAGE_LOG.columns, "transaction_id", *checks)
    ) as checked_df:
        failures_df = _flag_duplicates(checked_df).filter(
            any_of(map(F.col, check_names))
        )
        failed_checks = all_failure_reasons(
            **{name: F.col(name) for name in check_names}
        )
        warehouse.replace(
            QUALITY_FAILURES, failures_df.withColumn("failed_checks", failed_checks)
        )
        summary_df = _summarize_checks(
            checked_df, warehouse.read(QUALITY_FAILURES), check_names
        )
        warehouse.replace(QUALITY_SUMMARY, summary_df)


def _single_message_checks() -> dict[str, Column]:
    """Return the failure condition for each row-level check, keyed by check name."""

    def is_null_or_not_in(column: str, allowed_values: tuple[str, ...]) -> Column:
        return F.col(column).isNull() | ~F.col(column).isin(*allowed_values)

    return {
        "phone_format": ~F.col("phone").rlike(PHONE_PATTERN),
        "amount_positive": F.col("sent_amount") <= 0,
        "currency_known": is_null_or_not_in("currency", (XOF,)),
        "method_known": is_null_or_not_in("method", MAIN_METHODS),
        "status_known": is_null_or_not_in("status", STATUSES),
    }


def _flag_duplicates(messages: DataFrame) -> DataFrame:
    """Flag all but the first message per transaction ID. Only duplicated IDs are joined back."""
    arrival_key = F.struct(*ARRIVAL_ORDER)
    id_counts_df = messages.groupBy("transaction_id").agg(
        F.min(arrival_key).alias("first"), F.count("*").alias("n")
    )
    duplicate_ids_df = materialize(id_counts_df.filter(F.col("n") > 1).drop("n"))
    joined_df = join_lookup(messages, duplicate_ids_df, ["transaction_id"])
    return joined_df.withColumn(_UNIQUENESS_CHECK, arrival_key > F.col("first"))


def _summarize_checks(
    checked_df: DataFrame, failures_df: DataFrame, check_names: list[str]
) -> DataFrame:
    day = day_of("received_at").alias("day")
    totals_df = checked_df.groupBy(day).agg(F.count("*").alias("n_checked"))
    failure_counts_df = (
        failures_df.select(day, F.explode("failed_checks").alias("check_name"))
        .groupBy("day", "check_name")
        .agg(F.count("*").alias("n_failed"))
    )
    daily_checks_df = totals_df.withColumn("check_name", F.explode(F.lit(check_names)))
    return daily_checks_df.join(
        failure_counts_df, ["day", "check_name"], "left"
    ).fillna(0, ["n_failed"])
