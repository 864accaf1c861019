"""Entry points that run the scheduled jobs against a directory of tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import trial
from paytide.catalog import feed
from paytide.functions.numbers import zero_if_null
from paytide.functions.times import date_literal, day_of
from paytide.operators.rows import union_by_name
from paytide.plans import (
    daily_export,
    history_load,
    ingest_to_stats,
    nightly,
    reporting,
    snapshot,
)
from paytide.plans.resolution import run_resolution
from paytide.reports import views
from paytide.runtime import materialize, run_concurrently, new_scratch_path
from paytide.schemas import (
    ANOMALIES,
    CATALOG_LINES,
    DAILY_STATS,
    FX_RATES,
    PAYMENT_IMPORTS,
    PAYMENT_REVIEWS,
    PAYMENTS,
    PRODUCTS,
    RATE_IMPORTS,
)
from paytide.sources.topics import EARLIEST
from paytide.sources.warehouse import Warehouse, read_table, read_tables

_METRIC_TYPE = "decimal(30,6)"


def daily_batch_job(
    spark: SparkSession,
    data_dir: str,
    day: date = trial.BUSINESS_DAY,
    now: datetime = trial.RUN_TIME,
) -> DataFrame:
    """Run the nightly batch on a day's catalogue file and return the products table."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    inbox_dir = new_scratch_path(spark, "inbox")
    lines = read_table(spark, data_dir, CATALOG_LINES)
    feed.write_inbox_files(lines.filter(F.col("feed_date") == day), inbox_dir)
    nightly.run_daily_batch(
        warehouse,
        trial.create_scratch_lake(spark),
        feed.day_partition_path(inbox_dir, day),
        day,
        now,
    )
    return warehouse.read(PRODUCTS)


def catalog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending catalogue files in order and return the products table."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    nightly.catch_up_catalog(warehouse, read_table(spark, data_dir, CATALOG_LINES))
    return warehouse.read(PRODUCTS)


def daily_export_job(
    spark: SparkSession, data_dir: str, days: Collection[date] = trial.EXPORT_DAYS
) -> DataFrame:
    """Run the daily export for the given days and return a manifest of the output directories."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    lake = trial.create_scratch_lake(spark)
    run_concurrently(
        spark,
        *(partial(daily_export.run_daily_export, warehouse, lake, day) for day in days),
    )
    return daily_export.build_export_manifest(lake, days)


def history_load_job(
    spark: SparkSession, data_dir: str, now: datetime = trial.RUN_TIME
) -> DataFrame:
    """Bulk-load the pending payments and rates and return the outcome of each load."""
    imports = read_tables(spark, data_dir, PAYMENT_IMPORTS, RATE_IMPORTS)
    return history_load.load_history(
        trial.create_scratch_warehouse(spark, data_dir), *imports, "imports", now
    )


def ingest_to_daily_stats_job(
    spark: SparkSession, data_dir: str, now: datetime = trial.RUN_TIME
) -> DataFrame:
    """Ingest both message logs, then refresh and return the statistics for the affected days."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    topics = trial.get_payment_topic(spark, data_dir), trial.get_rate_topic(
        spark, data_dir
    )
    alert_topic = trial.create_scratch_topic(spark)
    checkpoint_dir = new_scratch_path(spark, "consumers")
    ingest_to_stats.run_ingest_to_stats(
        warehouse, *topics, alert_topic, checkpoint_dir, now, start=EARLIEST
    )
    affected_days = (
        ingest_to_stats.get_affected_days(warehouse).distinct().toDF("stat_date")
    )
    return (
        warehouse.read(DAILY_STATS).join(affected_days, "stat_date").drop("created_at")
    )


def anomaly_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the alerts on payments reviewed as non-fraudulent and return the anomaly log."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    output = new_scratch_path(spark, "resolution")
    return run_resolution(
        warehouse, read_table(spark, data_dir, PAYMENT_REVIEWS), output
    )


def database_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the five stored tables, partitioned by day, and return row counts per partition."""
    output = new_scratch_path(spark, "snapshot")
    snapshot.take_snapshot(trial.create_scratch_warehouse(spark, data_dir), output)
    return snapshot.build_snapshot_manifest(spark, output)


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, day: date = trial.BUSINESS_DAY
) -> DataFrame:
    """Refresh the dashboard and return a label, count and metric for each row of each panel."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    output = new_scratch_path(spark, "dashboard")
    return _summarize_tables(
        reporting.refresh_dashboard(warehouse, output, day),
        {
            "panel": "string",
            "row_no": "int",
            "label": "string",
            "n": "bigint",
            "figure": _METRIC_TYPE,
        },
        kpis=("row_no", "day", "n_payments", "total_amount"),
        methods=("row_no", "method", "n_payments", "total_amount"),
        anomalies=("row_no", "transaction_id", F.lit(None), "amount"),
        stats=("row_no", "stat_date", "n_payments", "total_amount"),
        rates=("row_no", "source", F.lit(None), "rate"),
    )


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the analysis and return the group, count and metric for each row of each section."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    output = new_scratch_path(spark, "analysis")
    null_column = F.lit(None)
    return _summarize_tables(
        reporting.refresh_analysis(warehouse, output),
        {
            "section": "string",
            "label": "string",
            "detail": "string",
            "n": "bigint",
            "figure": _METRIC_TYPE,
        },
        totals=(F.lit("all"), null_column, "n_payments", "total_amount"),
        methods=("method", null_column, "n_payments", "total_amount"),
        trend=("day", null_column, "n_payments", "total_amount"),
        anomalies=("anomaly_type", "severity", "n_anomalies", null_column),
        rates=("day", null_column, "n_quotes", "mean_rate"),
        categories=("category", null_column, "n_products", "mean_price_xof"),
    )


def _summarize_tables(
    tables: Mapping[str, DataFrame],
    schema: Mapping[str, str],
    **projections: tuple[Column | str, ...],
) -> DataFrame:
    """Union tables into a common schema: the table name, followed by its selected columns."""
    cast_columns = [
        F.col(column).cast(data_type) for column, data_type in schema.items()
    ]
    return union_by_name(
        tables[name].select(F.lit(name), *columns).toDF(*schema).select(*cast_columns)
        for name, columns in projections.items()
    )
