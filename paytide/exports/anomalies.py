"""The daily anomaly report: a JSON document with the day's counts and details, newest first.

The document is written as text lines: a header that opens the array, one detail record per line,
and a footer. Concatenating a day's part files in filename order yields the complete document at
any size, so no single task has to hold it in memory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.exports.lake import DOCUMENT_FIELDS, Dataset, Lake
from paytide.functions import json
from paytide.functions.fields import external_ddl, from_external, to_external
from paytide.functions.numbers import zero_if_null, sum_where
from paytide.operators.rows import compute_once, with_duplicate_salt, union_by_name
from paytide.reports.anomalies import count_anomalies_for_day, filter_detected_on
from paytide.runtime import materialize, short_lived_tables
from paytide.schemas import ANOMALIES
from paytide.sources.files import line_sort_key

REPORTS = Dataset("anomalies", "text", DOCUMENT_FIELDS)

DETAIL_FIELDS = ANOMALIES.pick(
    "transaction_id",
    "anomaly_type",
    "description",
    "amount",
    "method",
    "country",
    "severity",
    "detected_at",
)
_TIE_BREAKERS = (
    "transaction_id",
    "amount",
    "anomaly_type",
    "severity",
    "method",
    "country",
    "description",
)
_SUMMARY_SCHEMA = (
    "date string, total_anomalies bigint, "
    "par_type map<string,bigint>, par_severite map<string,bigint>"
)
_DETAILS_PREFIX = '"anomalies":['
_REPORT_SUFFIX = "]}"


def summarize_day(anomalies: DataFrame, day: date) -> DataFrame:
    """Return one row with the day's anomaly total and maps of counts by type and known severity."""

    def counts_by(facet: str) -> Column:
        entry = F.when(F.col("facet") == facet, F.struct("label", "n_anomalies"))
        return F.map_from_entries(F.sort_array(F.collect_list(entry)))

    total = sum_where(F.col("facet") == "anomaly_type", F.col("n_anomalies"))
    return count_anomalies_for_day(anomalies, day).agg(
        zero_if_null(total).alias("total_anomalies"),
        counts_by("anomaly_type").alias("par_type"),
        counts_by("severity").alias("par_severite"),
    )


def export_report(lake: Lake, anomalies: DataFrame, day: date) -> None:
    """Write a day's report. With no anomalies, the count is 0 and the maps and array are empty."""
    sort_keys = [F.desc("detected_at"), *map(F.asc_nulls_last, _TIE_BREAKERS), "copy"]
    with short_lived_tables():
        day_df = materialize(with_duplicate_salt(filter_detected_on(anomalies, day)))
        is_last = (
            F.col("copy")
            == day_df.orderBy(*_reversed_order()).limit(1).select("copy").scalar()
        )
        detail = F.concat_ws(
            "", json.to_object(*to_external(DETAIL_FIELDS)), F.when(~is_last, ",")
        )
        summary = json.to_object(F.lit(day.isoformat()).alias("date"), F.col("*"))
        header = F.regexp_replace(summary, r"\}\z", f",{_DETAILS_PREFIX}")
        sections = [
            summarize_day(day_df, day).select(header.alias("document")),
            day_df.withColumn("document", detail),
            lake.spark.range(1, numPartitions=1).select(
                F.lit(_REPORT_SUFFIX).alias("document")
            ),
        ]
        lines = union_by_name(
            df.withColumn("section", F.lit(i)) for i, df in enumerate(sections)
        )
        lake.replace_day(REPORTS, lines.orderBy("section", *sort_keys), day)


def read_summaries(lake: Lake) -> DataFrame:
    """Read one row per report, with its ``day`` and all JSON fields except the anomalies array."""
    headers = lake.read(REPORTS).filter(F.col("document").endswith(_DETAILS_PREFIX))
    report = F.from_json(F.concat("document", F.lit(_REPORT_SUFFIX)), _SUMMARY_SCHEMA)
    return compute_once(headers, ["day"], report=report).select("day", "report.*")


def read_details(lake: Lake) -> DataFrame:
    """Read each reported anomaly with its ``day`` and a ``line`` sort key giving report order."""
    text = F.col("document")
    lines = lake.read(REPORTS).filter(
        ~text.endswith(_DETAILS_PREFIX) & (text != _REPORT_SUFFIX)
    )
    detail = F.from_json(F.rtrim(text, F.lit(",")), external_ddl(DETAIL_FIELDS))
    parsed = compute_once(
        lines.withColumn("line", line_sort_key()), ["day", "line"], detail=detail
    )
    return parsed.select("day", "line", *from_external(DETAIL_FIELDS, F.col("detail")))


def _reversed_order() -> list[Column]:
    return [
        F.asc("detected_at"),
        *map(F.desc_nulls_first, _TIE_BREAKERS),
        F.desc("copy"),
    ]
