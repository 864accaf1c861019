"""Write strategies for plain Parquet tables that are safe to retry after an interruption.

Rows are first staged where readers cannot see them, then committed to the table once that write
is complete. Table folders are ordinary Parquet, which any tool can read and Spark can list.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from paytide.functions.times import day_of
from paytide.operators.rows import collect_distinct_days, union_by_name
from paytide.schemas import Table
from paytide.sources import files

DAY_PARTITION = "day"

_SUCCESS_MARKER = "_SUCCESS"
_BATCH_NAME_RE = re.compile(r"[\w.-]+")
# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {field.type}) `{field.name}`" for field in table.fields
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def make_table_writer(df: DataFrame, table: Table) -> DataFrameWriter:
    """Return a writer for ``df``, cast to the table's schema.

    Tables with a time column are partitioned by day and sorted by time. Each day is written by a
    single task, unless it is large enough for Spark to split.
    """
    typed_df = df.selectExpr(*table.casts)
    time_col = table.time_column
    if time_col is None:
        writer = typed_df.write
    else:
        by_day = typed_df.withColumn(DAY_PARTITION, day_of(time_col)).hint(
            "rebalance", DAY_PARTITION
        )
        writer = by_day.sortWithinPartitions(DAY_PARTITION, time_col).write.partitionBy(
            DAY_PARTITION
        )
    writer_with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    return writer_with_marker.option("partitionOverwriteMode", "static")


@dataclass(frozen=True)
class _TableFolder:
    spark: SparkSession
    parent: str
    table: Table

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.table.name}"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the full table, or only the partitions for ``days`` without listing the others."""
        if days is None:
            return self._scan(self.path)
        return self._scan(
            f"{self.path}/{DAY_PARTITION}={{{','.join(map(str, set(days)))}}}"
        )

    def _scan(self, pattern: str, **options: str) -> DataFrame:
        if not files.count_glob_matches(self.spark, pattern):
            return create_empty_df(self.spark, self.table)
        reader = self.spark.read.schema(self.table.ddl).options(**options)
        if DAY_PARTITION in self.table.columns and self.table.time_column:
            # The partition column is stored only in folder names, so it needs partition discovery.
            return (
                reader.option("basePath", self.path)
                .parquet(pattern)
                .select(self.table.columns)
            )
        return reader.parquet(pattern, recursiveFileLookup=True)

    def _write_once(self, df: DataFrame, folder: str) -> None:
        if not files.exists(self.spark, f"{folder}/{_SUCCESS_MARKER}"):
            make_table_writer(df, self.table).parquet(folder, mode="overwrite")


class AppendOnlyFolder(_TableFolder):
    """An append-only table in which each named batch is committed at most once.

    Tables with a time column are partitioned by day, and a batch's files are moved into the
    partitions one at a time. Unpartitioned tables store each batch in its own folder.
    """

    def append(self, df: DataFrame, batch: str) -> None:
        """Append a batch idempotently, resuming its commit if it has already been staged."""
        if not _BATCH_NAME_RE.fullmatch(batch):
            raise ValueError(
                f"Batch name {batch!r} must match {_BATCH_NAME_RE.pattern}"
            )
        if self.has(batch):
            return
        staging_path = f"{self.path}/_staged/batch-{batch}"
        self._write_once(df, staging_path)
        if self.table.time_column:
            for file in files.glob_paths(
                self.spark, f"{staging_path}/{DAY_PARTITION}=*/part-*"
            ):
                *_, partition, file_name = file.split("/")
                files.move(
                    self.spark,
                    file,
                    f"{self.path}/{partition}/batch-{batch}+{file_name}",
                )
        files.move(self.spark, staging_path, self._home(batch))

    def skip(self, batch: str) -> None:
        """Mark a batch as committed without writing it, when another batch includes its rows."""
        files.make_folder(self.spark, self._home(batch))

    def has(self, batch: str) -> bool:
        """Return whether a batch has been fully committed."""
        return files.exists(self.spark, self._home(batch))

    def has_unfinished(self) -> bool:
        """Return whether any batch has been started but not fully committed."""
        return files.count_glob_matches(self.spark, f"{self.path}/_staged/*") > 0

    def names(self, prefix: str) -> list[str]:
        """Return the committed batch names that start with ``prefix``."""
        batch_paths = files.glob_paths(self.spark, self._home(f"{prefix}*"))
        return [batch_path.rpartition("/batch-")[2] for batch_path in batch_paths]

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows of a single batch."""
        if self.table.time_column:
            return self._scan(self.path, pathGlobFilter=f"batch-{batch}+*")
        return self._scan(self._home(batch))

    def stream(self) -> DataFrame:
        """Read the table as a stream that processes each appended file once."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.table.ddl)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def has_days(self) -> bool:
        """Return whether the table has any day partitions."""
        return (
            files.count_glob_matches(self.spark, f"{self.path}/{DAY_PARTITION}=*") > 0
        )

    def declare_schema(self) -> None:
        """Write a zero-row file for schema inference if the table has no day partitions yet."""
        if not self.has_days():
            folder = f"{self.path}/{DAY_PARTITION}={_NULL_PARTITION}"
            create_empty_df(self.spark, self.table).write.parquet(folder, mode="append")

    def _home(self, batch: str) -> str:
        """Return a batch's committed path. For day-partitioned tables, it holds no data files."""
        return f"{self.path}/{'_added/' if self.table.time_column else ''}batch-{batch}"


class VersionedFolder(_TableFolder):
    """A table stored as full snapshots. A new version may be derived from the current one."""

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the latest version, retaining previous versions."""
        self._write_once(df, self._folder(max(self.versions(), default=0) + 1))

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/version-*/{_SUCCESS_MARKER}"
        )
        return [
            int(marker.split("/")[-2].removeprefix("version-")) for marker in markers
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the latest."""
        matching_versions = [
            number for number in self.versions() if version in (None, number)
        ]
        if not matching_versions:
            raise FileNotFoundError(f"No such version of the table at {self.path}")
        return self._scan(self._folder(matching_versions[-1]))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:010d}"


class KeyedFolder(_TableFolder):
    """A table with one row per key, where each micro-batch overwrites the affected day partitions.

    A read that overlaps a partition overwrite fails with a missing file error and can be retried.
    """

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` by key. It is evaluated multiple times, so it should be cheap to scan."""
        days = collect_distinct_days(df, day_of(self.table.time_column))
        unchanged_df = self.read(days).join(df, list(self.table.key), "left_anti")
        self.replace(union_by_name([df, unchanged_df]), batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the day partitions present in ``df``, or the whole table if unpartitioned.

        ``df`` may be derived from the table itself, since a retried batch reuses its staged output.
        Returns the staged rows, which are valid only until the next batch.
        """
        staging_path = f"{self.parent}/pending/{self.table.name}"
        marker = f"{staging_path}/_batch-{batch_id}"
        if not files.exists(self.spark, marker):
            df.selectExpr(*self.table.casts).write.parquet(
                staging_path, mode="overwrite"
            )
            files.make_folder(self.spark, marker)
        staged_df = self.spark.read.schema(self.table.ddl).parquet(staging_path)
        writer = make_table_writer(staged_df, self.table)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        return staged_df
