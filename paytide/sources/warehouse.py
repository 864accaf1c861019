"""Read and write access to the warehouse tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytide.functions.times import is_on_days, is_on_days_with_pushdown
from paytide.schemas import Table
from paytide.sources import files
from paytide.sources.folders import (
    DAY_PARTITION,
    AppendOnlyFolder,
    VersionedFolder,
    create_empty_df,
)

# Name prefix for batches appended by bulk loads.
BULK_LOAD_PREFIX = "load-"

_SEED_FILE = "_seed"


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory under ``folder``."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: Table, days: Collection[date] | None = None
) -> DataFrame:
    """Read a table from a data directory or saved warehouse, optionally filtered to ``days``.

    Uses partition pruning if the table is partitioned by day.
    """
    if Warehouse.is_saved_at(spark, folder):
        return Warehouse.open(spark, folder).read(table, days)
    df = spark.read.schema(table.ddl).parquet(table_path(folder, table))
    if days is not None:
        df = df.filter(is_on_days_with_pushdown(table.time_column, days))
        if DAY_PARTITION in df.columns:
            df = df.filter(is_on_days(DAY_PARTITION, days))
    return df.select(*table.columns)


def read_tables(
    spark: SparkSession,
    folder: str,
    *tables: Table,
    days: Collection[date] | None = None,
) -> list[DataFrame]:
    """Read each of the given tables with ``read_table``."""
    return [read_table(spark, folder, table, days) for table in tables]


def read_table_repartitioned(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    """Read a keyed table, repartitioning small non-warehouse inputs by key to use all cores."""
    df = read_table(spark, folder, table)
    if Warehouse.is_saved_at(spark, folder):
        return df
    return files.repartition_if_small(df, table_path(folder, table), *table.key)


@dataclass(frozen=True)
class Warehouse:
    """Tables layered over a read-only ``seed`` directory, with changes stored under ``root``.

    This gives a job a zero-copy clone of the seed tables. Without a seed, the tables start empty.
    Fact tables are appended to; keyed tables are replaced.
    """

    spark: SparkSession
    root: str
    seed: str | None = None

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, seed: str | None = None
    ) -> Warehouse:
        """Create a warehouse in a new or empty directory and persist its seed path."""
        if files.glob_paths(spark, f"{root}/*"):
            raise FileExistsError(f"{root} is not empty")
        if seed is not None and not files.glob_paths(spark, f"{seed}/*"):
            raise FileNotFoundError(f"There are no tables at {seed}")
        qualified_seed_path = files.qualify_path(spark, seed) if seed else ""
        files.write_text(spark, f"{root}/{_SEED_FILE}", qualified_seed_path)
        return cls.open(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse. An invalid path raises instead of reading as empty."""
        if not cls.is_saved_at(spark, root):
            raise FileNotFoundError(f"No warehouse has been created at {root}")
        return cls(spark, root, files.read_text(spark, f"{root}/{_SEED_FILE}") or None)

    @staticmethod
    def is_saved_at(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a warehouse initialized by ``create``."""
        return files.exists(spark, f"{folder}/{_SEED_FILE}")

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table's current contents, optionally filtered to ``days``."""
        history = self.history(table)
        base_df = history.read() if history.versions() else self.read_seed(table, days)
        df = base_df.unionByName(self.additions(table).read(days))
        return (
            df
            if days is None
            else df.filter(is_on_days_with_pushdown(table.time_column, days))
        )

    def read_seed(
        self, table: Table, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table's seed data, or return an empty DataFrame if there is no seed."""
        if self.seed is None:
            return create_empty_df(self.spark, table)
        return read_table(self.spark, self.seed, table, days)

    def locations(self, table: Table) -> list[str]:
        """Return the paths of the Parquet files or directories that make up a fact table."""
        additions = self.additions(table)
        appended_paths = (
            [files.qualify_path(self.spark, additions.path)]
            if additions.has_days()
            else []
        )
        if self.seed is None:
            return appended_paths
        if self.is_saved_at(self.spark, self.seed):
            return self.open(self.spark, self.seed).locations(table) + appended_paths
        return [
            files.qualify_path(self.spark, table_path(self.seed, table)),
            *appended_paths,
        ]

    def history(self, table: Table) -> VersionedFolder:
        """Return the folder of a keyed table's versions, excluding the seed."""
        return VersionedFolder(self.spark, f"{self.root}/versions", table)

    def additions(self, table: Table) -> AppendOnlyFolder:
        """Return the folder of a table's appended batches, excluding the seed."""
        return AppendOnlyFolder(self.spark, self.root, table)

    def append(self, table: Table, df: DataFrame, batch_name: str) -> None:
        """Append a named batch idempotently. Rows, even late ones, are partitioned by event day."""
        self.additions(table).append(df, batch_name)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace a keyed table with ``df``, which may be derived from its current contents."""
        self.history(table).replace(df)
