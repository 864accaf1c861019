"""Snapshot the stored tables to day-partitioned Parquet, to offload reporting from the database."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.operators.rows import union_by_name
from paytide.runtime import run_concurrently
from paytide.schemas import STORED_TABLES, Table
from paytide.sources import files
from paytide.sources.database import Database
from paytide.sources.folders import DAY_PARTITION, make_table_writer
from paytide.sources.warehouse import Warehouse, table_path


def take_snapshot(source: Database | Warehouse, output: str) -> None:
    """Copy the five stored tables to ``output``, overwriting any previous snapshot there.

    Payments, anomalies and quotes are partitioned by day; the two keyed tables have no history to
    partition. The output can be used as the input of any query or to seed a new warehouse.
    Snapshotting a warehouse also compacts the small files written by streaming jobs.
    """
    seed = source.seed if isinstance(source, Warehouse) else None
    files.claim_folder(source.spark, output, "snapshot", seed)
    copy_tables(source, STORED_TABLES, output)


def copy_tables(
    source: Database | Warehouse, tables: Iterable[Table], output: str
) -> None:
    """Copy tables concurrently to ``output``, which the calling job must already have claimed."""
    run_concurrently(
        source.spark, *(partial(_copy_table, source, table, output) for table in tables)
    )


def build_snapshot_manifest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the rows per table and day partition. The day is null for undated rows."""

    def read_partition_values(table: Table) -> DataFrame:
        reader = spark.read.schema(f"{table.ddl}, {DAY_PARTITION} date")
        df = reader.parquet(table_path(snapshot_dir, table))
        return df.select(F.lit(table.name).alias("table_name"), DAY_PARTITION)

    by_partition = union_by_name(map(read_partition_values, STORED_TABLES)).groupBy(
        "table_name", DAY_PARTITION
    )
    return by_partition.agg(F.count("*").alias("n_rows"))


def _copy_table(source: Database | Warehouse, table: Table, output: str) -> None:
    make_table_writer(source.read(table), table).parquet(
        table_path(output, table), mode="overwrite"
    )
