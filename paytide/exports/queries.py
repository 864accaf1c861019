"""Export queries over a directory of tables. Each reads back and returns the data it wrote."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import trial
from paytide.catalog import feed, pricing
from paytide.exports import anomalies, archive, catalog, payments, stats
from paytide.functions.numbers import zero_if_null
from paytide.functions.times import is_on_days
from paytide.operators.rows import union_by_name
from paytide.operators.sequences import with_row_numbers
from paytide.reports.payments import is_stored_late
from paytide.runtime import cached, materialize, run_concurrently, new_scratch_path
from paytide.schemas import (
    ANOMALIES,
    CATALOG_LINES,
    DAILY_STATS,
    FX_RATES,
    PAYMENT_EXPORT_LINES,
    PAYMENTS,
)
from paytide.sources.warehouse import read_table_repartitioned, read_table


def export_payment_snapshot(
    spark: SparkSession, data_dir: str, day: date = trial.BUSINESS_DAY
) -> DataFrame:
    """Export one day's payments as CSV, oldest first and without phone numbers."""
    lake = trial.create_scratch_lake(spark)
    payments.export_day(lake, read_table(spark, data_dir, PAYMENTS, [day]), day)
    return lake.read(payments.SNAPSHOTS).drop("day")


def export_anomaly_report(
    spark: SparkSession, data_dir: str, day: date = trial.BUSINESS_DAY
) -> DataFrame:
    """Export one day's JSON anomaly report and flatten it into total, count and detail rows."""
    lake = trial.create_scratch_lake(spark)
    anomalies.export_report(lake, read_table(spark, data_dir, ANOMALIES, [day]), day)
    summary_df = anomalies.read_summaries(lake)
    details_df = anomalies.read_details(lake).select("line", "transaction_id", "amount")
    details_df = with_row_numbers(details_df, ["line"]).select(
        "transaction_id", "row_no", "amount"
    )
    entries = {
        "total": summary_df.select("date", "total_anomalies").toDF("label", "n"),
        "type": summary_df.select(F.explode("par_type").alias("label", "n")),
        "severity": summary_df.select(F.explode("par_severite").alias("label", "n")),
        "detail": details_df.toDF("label", "n", "amount"),
    }
    return union_by_name(
        df.select(F.lit(entry).alias("entry"), "*") for entry, df in entries.items()
    )


def export_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's statistics as a JSON array, in both the nightly and manual formats."""
    lake = trial.create_scratch_lake(spark)
    stats_df = read_table(spark, data_dir, DAILY_STATS)
    run_concurrently(
        spark,
        lambda: stats.export_nightly_stats(lake, stats_df),
        lambda: stats.export_manual_stats(lake, stats_df),
    )
    return union_by_name(
        stats.read_stats(lake, dataset).select(
            F.lit(dataset.prefix).alias("dataset"), "*"
        )
        for dataset in (stats.NIGHTLY_STATS, stats.MANUAL_STATS)
    )


def export_priced_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all catalogue feeds as day-partitioned CSV, priced in USD at the latest rate."""
    lake = trial.create_scratch_lake(spark)
    valid_df = feed.filter_valid_records(
        feed.parse_lines(read_table(spark, data_dir, CATALOG_LINES))
    )
    rate = pricing.get_pricing_rate(read_table(spark, data_dir, FX_RATES))
    with cached(pricing.with_usd_price(valid_df, rate)) as priced_df:
        catalog.export_all_feeds(lake, priced_df)
    return lake.read(catalog.PRICED_FEEDS).withColumnRenamed("day", "feed_date")


def lake_backfill_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each day as of midnight, then re-export the days with late-arriving payments."""
    lake = trial.create_scratch_lake(spark)
    payments_df = read_table(spark, data_dir, PAYMENTS)
    payments.export_all_days(lake, payments_df.filter(~is_stored_late()))
    initial_df = (
        lake.read(payments.SNAPSHOTS).groupBy("day").agg(F.count("*").alias("n_first"))
    )
    initial_df = materialize(initial_df)

    rewritten_days = payments.export_late_days(lake, payments_df)
    final_df = lake.read(payments.SNAPSHOTS).groupBy("day")
    final_df = final_df.agg(
        F.count("*").alias("n_final"), F.sum("amount").alias("total_amount")
    )
    return final_df.join(initial_df, "day", "left").select(
        "day",
        payments.SNAPSHOTS.folder_of(F.col("day")).alias("folder"),
        zero_if_null("n_first").alias("n_first"),
        "n_final",
        "total_amount",
        is_on_days("day", rewritten_days).alias("rewritten"),
    )


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exported and stored payments by day to find missing and stale files."""
    lines = read_table_repartitioned(spark, data_dir, PAYMENT_EXPORT_LINES)
    return archive.reconcile_records(lines, read_table(spark, data_dir, PAYMENTS))


def lake_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the exported payments to one typed, deduplicated table partitioned by day."""
    lines = read_table_repartitioned(spark, data_dir, PAYMENT_EXPORT_LINES)
    return archive.migrate(lines, new_scratch_path(spark, "migration"))
