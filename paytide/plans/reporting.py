"""Refresh jobs for the dashboard tables and the full-history analysis tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytide.operators.sequences import get_latest_rows
from paytide.reports import anomalies, payments, products, rates, stats
from paytide.runtime import materialize, run_concurrently
from paytide.schemas import ANOMALIES, DAILY_STATS, FX_RATES, PAYMENTS, PRODUCTS, RATE
from paytide.sources import files
from paytide.sources.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse, output: str, day: date
) -> dict[str, DataFrame]:
    """Overwrite the five panel tables under ``output`` and return the written tables by name."""
    read = warehouse.read
    usage_rank = F.row_number().over(Window.orderBy(F.desc("n_payments"), "method"))
    alerts = read(ANOMALIES).select(
        "transaction_id", "amount", "anomaly_type", "severity", "country", "detected_at"
    )
    quotes = read(FX_RATES).select("source", "rate", "collected_at")
    panels = {
        "kpis": payments.day_kpis(
            read(PAYMENTS, [day]), read(ANOMALIES, [day]), day
        ).withColumns({"day": F.lit(day), "row_no": F.lit(1)}),
        "methods": payments.method_breakdown(read(PAYMENTS)).withColumn(
            "row_no", usage_rank
        ),
        "anomalies": get_latest_rows(alerts, 20, "detected_at"),
        "stats": stats.stats_history(read(DAILY_STATS), 30),
        "rates": get_latest_rows(quotes, 10, "collected_at"),
    }
    return _overwrite_tables(warehouse.spark, output, "dashboard", panels)


def refresh_analysis(warehouse: Warehouse, output: str) -> dict[str, DataFrame]:
    """Overwrite the analysis tables under ``output`` and return the written tables by name.

    The three payment sections share a single scan of the payments table.
    """
    read = warehouse.read
    pre_aggregated = materialize(payments.pre_aggregate_payments(read(PAYMENTS)))
    mean_rates = rates.compute_daily_mean_rates(read(FX_RATES))
    sections = {
        "totals": payments.global_stats(pre_aggregated),
        "methods": payments.method_breakdown(pre_aggregated),
        "trend": payments.daily_trend(pre_aggregated),
        "anomalies": anomalies.anomaly_breakdown(read(ANOMALIES)),
        "anomaly_matrix": anomalies.anomaly_pivot(read(ANOMALIES)),
        "rates": mean_rates.withColumn("mean_rate", F.col("mean_rate").cast(RATE)),
        "categories": products.category_summary(read(PRODUCTS)),
    }
    return _overwrite_tables(warehouse.spark, output, "analysis", sections)


def _overwrite_tables(
    spark: SparkSession, output: str, job_name: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def overwrite_table(name: str) -> DataFrame:
        tables[name].write.parquet(f"{output}/{name}", mode="overwrite")
        return spark.read.schema(tables[name].schema).parquet(f"{output}/{name}")

    files.claim_folder(spark, output, job_name)
    written = run_concurrently(
        spark, *(partial(overwrite_table, name) for name in tables)
    )
    return dict(zip(tables, written, strict=True))
