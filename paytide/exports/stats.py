"""Export stored daily statistics as JSON arrays, in the two formats that consumers expect.

For a day without statistics, the nightly export writes an empty array; the manual export skips it.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.exports.lake import DOCUMENT_FIELDS, Dataset, Lake
from paytide.functions import json
from paytide.functions.fields import external_ddl, from_external, to_external
from paytide.functions.times import is_on_days
from paytide.operators.rows import fill_missing_days, create_days_df
from paytide.schemas import DAILY_STATS

NIGHTLY_STATS = Dataset("batch", "text", DOCUMENT_FIELDS, part="stats")
MANUAL_STATS = Dataset("stats", "text", DOCUMENT_FIELDS)


def export_nightly_stats(
    lake: Lake, stats: DataFrame, days: Collection[date] | None = None
) -> None:
    """Export the given days, or by default every day from the first stored date to the last."""
    if days is None:
        json_df = fill_missing_days(_to_json_arrays(stats))
    else:
        json_df = create_days_df(lake.spark, days).join(
            _to_json_arrays(stats), "day", "left"
        )
    lake.replace_days(NIGHTLY_STATS, json_df.fillna("[]", ["document"]), F.col("day"))


def export_manual_stats(
    lake: Lake, stats: DataFrame, days: Collection[date] | None = None
) -> None:
    """Export the days that have statistics, optionally filtered to ``days``."""
    filtered_df = stats if days is None else stats.filter(is_on_days("stat_date", days))
    lake.replace_days(MANUAL_STATS, _to_json_arrays(filtered_df), F.col("day"))


def read_stats(lake: Lake, dataset: Dataset) -> DataFrame:
    """Return one row per exported array, with its date, ``n_records`` and metrics, if any."""
    metric_fields = DAILY_STATS.without("stat_date")
    array = F.from_json("document", f"array<struct<{external_ddl(metric_fields)}>>")
    return (
        lake.read(dataset)
        .withColumn("array", array)
        .select(
            F.col("day").alias("stat_date"),
            F.size("array").alias("n_records"),
            *from_external(metric_fields, F.get("array", 0)),
        )
    )


def _to_json_arrays(stats: DataFrame) -> DataFrame:
    array = F.concat(
        F.lit("["), json.to_object(*to_external(DAILY_STATS.fields)), F.lit("]")
    )
    return stats.select(F.col("stat_date").alias("day"), array.alias("document"))
