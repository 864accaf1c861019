"""Read and validate the daily catalogue CSV files.

Files are read as text and each line is parsed independently. An unclosed quote therefore corrupts
one record rather than the rest of the file, and large files remain splittable across tasks.

A *lines* DataFrame has ``feed_date``, ``line_text`` and a ``line_id`` that increases within a day.
Every character of ``line_text`` is significant. It excludes the file's leading byte-order mark and
the line terminator (LF or CRLF).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.functions import csv
from paytide.functions.fields import any_of, first_failure_reason, exceeds_max_length
from paytide.functions.times import date_literal
from paytide.operators.rows import compute_once
from paytide.schemas import PRODUCTS, Field
from paytide.sources import files

FEED_FIELDS = PRODUCTS.without("price_usd", "updated_at")
FEED_COLUMNS = [field.name for field in FEED_FIELDS]
HEADER = ",".join(field.external_name for field in FEED_FIELDS)

_BYTE_ORDER_MARK = "\ufeff"
_VALUE_PATTERNS = {
    "price_xof": r"\A-?(\d++\.?\d*+|\.\d++)\z",
    "stock": r"\A-?\d+\z",
    "added_on": r"\A(?!0000)\d{4}-\d\d-\d\d\z",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the seven typed fields, ``is_record`` and ``reason``.

    Empty lines and headers are not records. ``reason`` is the first failed validation check for
    an invalid record, and is null on all other lines.
    """
    is_record = ~F.col("line_text").isin("", HEADER)
    raw_df = csv.with_parsed_fields(lines, FEED_COLUMNS)
    raw_fields = F.col("written")

    def cast_field(field: Field) -> Column:
        value = raw_fields[field.name]
        pattern = _VALUE_PATTERNS.get(field.name)
        return (
            F.when(value.rlike(pattern), value.try_cast(field.type))
            if pattern
            else value
        )

    def is_unparseable(name: str) -> Column:
        return F.col(name).isNull() & raw_fields[name].isNotNull()

    required_columns = [field.name for field in FEED_FIELDS if field.required]
    reason = first_failure_reason(
        bad_shape=raw_fields.isNull(),
        missing_field=any_of(raw_fields[name].isNull() for name in required_columns),
        bad_price=is_unparseable("price_xof"),
        bad_stock=is_unparseable("stock"),
        bad_date=is_unparseable("added_on"),
        too_long=exceeds_max_length(FEED_FIELDS),
    )
    values = {field.name: cast_field(field) for field in FEED_FIELDS}
    validation = {"is_record": is_record, "reason": F.when(is_record, reason)}
    return (
        compute_once(raw_df, raw_df.columns, **values)
        .withColumns(validation)
        .drop("written")
    )


def is_valid_record() -> Column:
    """Return a predicate matching parsed lines that are valid records."""
    return F.col("is_record") & F.col("reason").isNull()


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records with ``feed_date`` and ``line_id``, without deduplicating."""
    return parsed.filter(is_valid_record()).select(
        "feed_date", "line_id", *FEED_COLUMNS
    )


def write_quarantine(parsed: DataFrame, path: str, day: date | None = None) -> None:
    """Write rejected records with their reasons and raw text, partitioned by ``feed_date``.

    If ``parsed`` covers a single day, pass ``day`` to overwrite that partition even when there are
    no rejected records, clearing any left by a previous run.
    """
    rejected = parsed.filter(F.col("reason").isNotNull())
    rejected = rejected.select("line_id", "reason", "line_text", "feed_date")
    if day is None:
        writer = rejected.write.partitionBy("feed_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode="overwrite")
    else:
        rejected.drop("feed_date").write.parquet(
            day_partition_path(path, day), mode="overwrite"
        )


def day_partition_path(base_path: str, day: date) -> str:
    """Return the path of a day's partition in an inbox or quarantine directory."""
    return f"{base_path}/feed_date={day.isoformat()}"


def write_inbox_files(lines: DataFrame, inbox: str) -> None:
    """Write lines to a new inbox, preserving line order across each day's files sorted by name.

    Lines round-trip exactly regardless of file boundaries: a line ending in a carriage return is
    terminated with CRLF, and a line starting with a byte-order mark is preceded by an empty line.
    """
    sort_keys = ["feed_date", "line_id"]
    text = F.col("line_text")
    prefix = F.when(text.startswith(_BYTE_ORDER_MARK), "\n")
    escaped = F.concat_ws("", prefix, text, F.when(text.endswith("\r"), "\r"))
    sorted_df = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.select("feed_date", escaped.alias("value")).write.partitionBy(
        "feed_date"
    ).text(inbox)


def read_file(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one day's lines from a file or a directory of part files. Raise if it is missing."""
    return _read_lines(spark, path).withColumn("feed_date", date_literal(day))


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read all lines from an inbox partitioned into ``feed_date=YYYY-MM-DD`` directories."""
    lines = _read_lines(spark, inbox)
    if "feed_date" in lines.columns:
        return lines.withColumn("feed_date", F.col("feed_date").cast("date"))
    if lines.inputFiles():
        raise ValueError(
            f"The files in {inbox} are not in feed_date=YYYY-MM-DD folders"
        )
    return lines.withColumn("feed_date", F.lit(None).cast("date"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No catalogue file at {path}")
    text = F.regexp_replace("value", r"\r\z", "")
    lines = spark.read.text(path, lineSep="\n")
    return lines.withColumns(
        {"line_id": files.line_sort_key(), "line_text": text}
    ).drop("value")
