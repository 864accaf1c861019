"""Daily export of payments, anomalies and statistics to the data lake."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.exports import anomalies, payments, stats
from paytide.exports.lake import Dataset, Lake
from paytide.functions.times import is_on_days
from paytide.operators.rows import create_days_df, union_by_name
from paytide.runtime import run_concurrently
from paytide.schemas import ANOMALIES, DAILY_STATS, PAYMENTS, TOTAL
from paytide.sources.warehouse import Warehouse


def run_daily_export(warehouse: Warehouse, lake: Lake, day: date) -> None:
    """Export a day's payment snapshot and anomaly report, even if empty, and any stored stats."""
    run_concurrently(
        warehouse.spark,
        lambda: payments.export_day(lake, warehouse.read(PAYMENTS, [day]), day),
        lambda: anomalies.export_report(lake, warehouse.read(ANOMALIES, [day]), day),
        lambda: stats.export_manual_stats(lake, warehouse.read(DAILY_STATS), [day]),
    )


def build_export_manifest(lake: Lake, days: Collection[date]) -> DataFrame:
    """Return the folder, record count and total amount of each dataset exported for ``days``."""
    stats_df = stats.read_stats(lake, stats.MANUAL_STATS)
    records_by_dataset = {
        payments.SNAPSHOTS: lake.read(payments.SNAPSHOTS),
        anomalies.REPORTS: anomalies.read_details(lake),
        stats.MANUAL_STATS: stats_df.select("stat_date", "total_amount").toDF(
            "day", "amount"
        ),
    }

    def build_entries(dataset: Dataset) -> DataFrame:
        # Add an uncounted placeholder row per folder, so empty folders still appear in the manifest.
        placeholders = create_days_df(
            lake.spark, (day for day in days if lake.holds(dataset, day))
        )
        records = records_by_dataset[dataset].filter(is_on_days("day", days))
        return union_by_name(
            [placeholders, records.select("day", "amount", F.lit(1).alias("record"))]
        ).withColumns(
            {
                "dataset": F.lit(dataset.prefix),
                "folder": dataset.folder_of(F.col("day")),
            }
        )

    return (
        union_by_name(map(build_entries, records_by_dataset))
        .groupBy("day", "dataset", "folder")
        .agg(
            F.count("record").alias("n_records"),
            F.sum("amount").cast(TOTAL).alias("total_amount"),
        )
    )
