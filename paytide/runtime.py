"""Session setup, shared scratch space and helpers for running multiple Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paytide.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Cached data is reused by only a few actions, so compression would cost as much as decoding it.
UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every Column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries reuse their plans, and concurrent ones exceed the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **UNCOMPRESSED_CACHE_SETTINGS,
}
_folder_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def build_session(
    name: str = "paytide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs do not require these defaults."""
    config = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="paytide-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The table is deleted when the enclosing ``short_lived_tables`` block exits, or on
    application exit if there is no such block.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    rows.write.parquet(folder)
    file_system, path = files.resolve_path(spark, folder)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with short_lived_tables():
        return outer_context.run(materialize, build_fn())


def release_shuffles(spark: SparkSession) -> None:
    """Trigger shuffle file cleanup for completed writes instead of waiting up to 30 minutes.

    Spark's ContextCleaner detects unused shuffles only after a garbage collection, and the most
    recent query remains referenced until another one has run.
    """
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialized in this block on exit, as required by long-running streams."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that stragglers do not leave the cluster idle.

    Returns results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
