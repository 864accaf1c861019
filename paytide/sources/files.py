"""File utilities that use the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
# Below this input size, task startup overhead exceeds the processing time.
_MIN_TASK_BYTES = 256 * 1024


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, location).decode()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if the path does not exist."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        file_system.mkdirs(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    file_system, path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within a file system. ``target`` must not already exist."""
    file_system, path = resolve_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


def line_sort_key() -> Column:
    """Return a split-independent sort key of file name and line position. Evaluate at scan time."""
    return F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("ordinal"),
    )


def claim_folder(
    spark: SparkSession, folder: str, job: str, *inputs: str | None
) -> None:
    """Reserve an output folder for a job that overwrites its tables on every run.

    The folder must be new, empty or already owned by the job, and must not be one of the job's
    ``inputs``. A misconfigured path then fails fast instead of causing data loss.
    """
    if qualify_path(spark, folder) in (
        qualify_path(spark, location) for location in inputs if location
    ):
        raise ValueError(
            f"{folder} is the seed or another input of the {job}; name another folder"
        )
    marker = f"{folder}/_written_by_{job}"
    if not exists(spark, marker):
        if glob_paths(spark, f"{folder}/*"):
            raise FileExistsError(
                f"{folder} holds files that no {job} wrote; name another folder"
            )
        make_folder(spark, marker)


def repartition_if_small(df: DataFrame, location: str, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``location`` has too few input splits.

    Useful before expensive per-row processing. Large and very small inputs are returned unchanged.
    """
    file_system, path = resolve_path(df.sparkSession, location)
    summary = file_system.getContentSummary(path)
    n_files = summary.getFileCount()
    n_bytes = summary.getLength()
    n_splits = max(n_files, n_bytes // _ROW_GROUP_BYTES)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Repartition to full parallelism or not at all: a stream reuses this plan as its input grows.
    should_repartition = n_splits < min(parallelism, n_bytes // _MIN_TASK_BYTES)
    return df.repartition(parallelism, *keys) if should_repartition else df


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions to avoid writing many small files."""
    return df.hint("rebalance")
