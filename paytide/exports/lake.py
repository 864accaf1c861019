"""Data lake layout: one ``prefix/year=YYYY/month=MM/day=DD`` partition of part files per day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.functions.fields import external_ddl, from_external, to_external
from paytide.schemas import Field, Table
from paytide.sources import files
from paytide.sources.folders import create_empty_df

# Standard CSV: quotes are doubled, whitespace is preserved, and values may span lines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
}
_OPTIONS = {"csv": _CSV_OPTIONS, "text": {"lineSep": "\n"}}

# Text datasets have a single column containing one line of JSON.
DOCUMENT_FIELDS = (Field("document", "string", "value"),)


@dataclass(frozen=True)
class Dataset:
    """An export definition. Datasets that share a prefix use a ``part`` subpartition per day."""

    prefix: str
    format: str
    fields: tuple[Field, ...]
    part: str | None = None

    def folder(self, day: date) -> str:
        """Return a day's partition path, relative to the lake root."""
        day_path = (
            f"{self.prefix}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
        )
        return f"{day_path}/part={self.part}" if self.part else day_path

    def partitions(self, day: Column) -> dict[str, Column]:
        """Return the partition column expressions for ``day``, keyed by column name."""
        date_parts = F.split(day.cast("string"), "-")
        date_columns = {
            "year": date_parts[0],
            "month": date_parts[1],
            "day": date_parts[2],
        }
        return date_columns | {"part": F.lit(self.part)} if self.part else date_columns

    def folder_of(self, day: Column) -> Column:
        """Return the same path as ``folder``, as a column expression."""
        parts = (
            F.concat(F.lit(f"{name}="), value)
            for name, value in self.partitions(day).items()
        )
        return F.concat_ws("/", F.lit(self.prefix), *parts)


@dataclass(frozen=True)
class Lake:
    """A data lake under ``root``. Writing a day overwrites only that day's partition."""

    spark: SparkSession
    root: str

    def replace_day(self, dataset: Dataset, df: DataFrame, day: date) -> None:
        """Overwrite one day, even if empty. Sort order is preserved across files in name order."""
        writer = df.select(*to_external(dataset.fields)).write.options(
            **_OPTIONS[dataset.format]
        )
        writer.save(f"{self.root}/{dataset.folder(day)}", dataset.format, "overwrite")

    def replace_days(
        self, dataset: Dataset, df: DataFrame, day: Column, order_by: Sequence[str] = ()
    ) -> None:
        """Overwrite all days in ``df`` in one pass, splitting large days by ``order_by`` range."""
        partitions = dataset.partitions(day)
        ranged_df = df.repartitionByRange(day, *order_by)
        sorted_df = ranged_df.withColumns(partitions).sortWithinPartitions(
            *partitions, *order_by
        )
        writer = sorted_df.select(*to_external(dataset.fields), *partitions).write
        writer = writer.options(
            partitionOverwriteMode="dynamic", **_OPTIONS[dataset.format]
        )
        writer.save(
            f"{self.root}/{dataset.prefix}",
            dataset.format,
            "overwrite",
            list(partitions),
        )

    def holds(self, dataset: Dataset, day: date) -> bool:
        """Return whether the partition for ``day`` exists."""
        return files.exists(self.spark, f"{self.root}/{dataset.folder(day)}")

    def read(self, dataset: Dataset) -> DataFrame:
        """Read all rows with their partition date as ``day``. Filtering on it prunes partitions."""
        path = f"{self.root}/{dataset.prefix}"
        if not files.glob_paths(self.spark, f"{path}/year=*"):
            return create_empty_df(
                self.spark, Table(path, (Field("day", "date"), *dataset.fields))
            )
        schema = f"{external_ddl(dataset.fields)}, year int, month int, day int"
        reader = self.spark.read.options(**_OPTIONS[dataset.format])
        if dataset.part:
            df = reader.load(path, dataset.format, f"{schema}, part string")
            df = df.filter(F.col("part") == dataset.part)
        else:
            df = reader.load(path, dataset.format, schema)
        day = F.make_date("year", "month", "day").alias("day")
        return df.select(day, *from_external(dataset.fields))
