"""Audit and migrate payment snapshots that may be stale, modified or truncated.

Lines are validated independently, so a corrupt line does not affect the others. A *lines*
DataFrame has ``export_date``, ``line_text`` and a ``line_id`` that increases within each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.exports.lake import Lake
from paytide.exports.payments import SNAPSHOTS
from paytide.functions import csv
from paytide.functions.fields import any_of, first_failure_reason, exceeds_max_length
from paytide.functions.numbers import zero_if_null
from paytide.functions.times import day_of, parse_iso
from paytide.operators.rows import compute_once, deduplicate_by_key, union_by_name
from paytide.runtime import cached, run_concurrently
from paytide.schemas import MONEY, TOTAL, Field, Table
from paytide.sources import files
from paytide.sources.folders import DAY_PARTITION, make_table_writer
from paytide.sources.warehouse import table_path

MIGRATED = Table(
    "payments", (*SNAPSHOTS.fields, Field("export_date", "date")), time_column="txn_ts"
)
HEADER = ",".join(field.external_name for field in SNAPSHOTS.fields)

_COLUMNS = [field.name for field in SNAPSHOTS.fields]
_AMOUNT_PATTERN = r"\A-?\d++(\.\d++)?\z"


def read_lines(lake: Lake) -> DataFrame:
    """Read the raw lines of all payment snapshots in the lake, splitting on line feeds only."""
    reader = lake.spark.read.schema("value string, year int, month int, day int")
    return reader.text(f"{lake.root}/{SNAPSHOTS.prefix}", lineSep="\n").select(
        files.line_sort_key().alias("line_id"),
        F.make_date("year", "month", "day").alias("export_date"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the nine typed fields, ``is_record`` and, for an invalid record, a ``reason``."""
    parsed_df = csv.with_parsed_fields(lines, _COLUMNS)
    raw_fields = F.col("written")
    raw_amount = raw_fields["amount"]
    values = {name: raw_fields[name] for name in _COLUMNS} | {
        "amount": F.when(raw_amount.rlike(_AMOUNT_PATTERN), raw_amount.try_cast(MONEY)),
        "txn_ts": parse_iso(F.replace(raw_fields["txn_ts"], F.lit(" "), F.lit("T"))),
    }
    reason = first_failure_reason(
        bad_shape=raw_fields.isNull(),
        missing_field=any_of(
            raw_fields[f.name].isNull() for f in SNAPSHOTS.fields if f.required
        ),
        bad_amount=F.isnull("amount"),
        bad_time=F.isnull("txn_ts"),
        too_long=exceeds_max_length(SNAPSHOTS.fields),
    )
    is_record = ~F.col("line_text").isin("", HEADER)
    checks = {"is_record": is_record, "reason": F.when(is_record, reason)}
    return (
        compute_once(parsed_df, parsed_df.columns, **values)
        .withColumns(checks)
        .drop("written")
    )


def reconcile_records(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return daily stored and exported totals, with counts of missing and extra records.

    A payment matches a valid record in its own day's file if all nine fields are equal. Both sides
    are grouped by content in one aggregation, so duplicates are combined before the shuffle.
    """
    is_valid = F.col("is_record") & F.isnull("reason")
    exported_df = parse_lines(lines).select(
        F.col("export_date").alias("day"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in _COLUMNS),
        "is_record",
    )
    stored_df = payments.withColumns(
        {"day": day_of("txn_ts"), "is_stored": F.lit(True)}
    )
    # CSV does not distinguish empty strings from nulls.
    record_counts = (
        union_by_name([exported_df, stored_df]).fillna("").groupBy("day", *_COLUMNS)
    )
    record_counts = record_counts.agg(
        F.count("is_stored").alias("stored"),
        F.count_if("is_record").alias("exported"),
        F.count("is_record").alias("lines"),
    )
    n_stored = F.col("stored")
    n_exported = F.col("exported")
    amount = F.col("amount")
    n_missing = F.sum(n_stored - F.least(n_stored, n_exported))
    n_extra = F.sum(n_exported - F.least(n_stored, n_exported))
    status = F.when(F.sum("lines") == 0, "missing").when(
        n_missing + n_extra == 0, "current"
    )
    return record_counts.groupBy("day").agg(
        F.sum(n_stored).alias("n_stored"),
        zero_if_null(F.sum(amount * n_stored)).cast(TOTAL).alias("stored_amount"),
        F.sum(n_exported).alias("n_exported"),
        zero_if_null(F.sum(F.when(amount.isNull(), n_exported))).alias("n_invalid"),
        zero_if_null(F.sum(amount * n_exported)).cast(TOTAL).alias("exported_amount"),
        n_missing.alias("n_missing"),
        n_extra.alias("n_extra"),
        status.otherwise("stale").alias("verdict"),
    )


def migrate(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return a typed, day-partitioned table of each transaction's first valid record.

    Invalid records go to a sibling ``quarantine`` folder. Reruns overwrite both idempotently.
    """
    spark = lines.sparkSession
    path = table_path(output_dir, MIGRATED)
    files.claim_folder(spark, output_dir, "migration")
    text = F.when(F.isnotnull("reason"), F.col("line_text"))
    with cached(
        parse_lines(lines).filter("is_record").withColumn("line_text", text)
    ) as records_df:
        valid_df = records_df.filter(F.isnull("reason")).select(
            "line_id", *MIGRATED.columns
        )
        deduped_df = deduplicate_by_key(
            valid_df, ["transaction_id"], ["export_date", "line_id"]
        )
        rejected_df = records_df.select(
            "export_date", "line_id", "reason", "line_text"
        ).dropna()
        run_concurrently(
            spark,
            lambda: make_table_writer(deduped_df, MIGRATED).parquet(
                path, mode="overwrite"
            ),
            lambda: rejected_df.write.parquet(
                f"{output_dir}/quarantine", mode="overwrite"
            ),
        )
    migrated_df = spark.read.schema(f"{MIGRATED.ddl}, {DAY_PARTITION} date").parquet(
        path
    )
    return migrated_df.select(*_COLUMNS, DAY_PARTITION, "export_date")
