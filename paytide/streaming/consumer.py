"""Shared setup for streaming jobs: storage, start position and micro-batch execution."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paytide.ingest.decode import decode_payments, decode_rates
from paytide.runtime import (
    UNCOMPRESSED_CACHE_SETTINGS,
    cached,
    is_local,
    session_settings,
    short_lived_tables,
)
from paytide.schemas import Table
from paytide.sources.folders import AppendOnlyFolder, KeyedFolder
from paytide.sources.topics import EARLIEST, StartPosition, Topic

# RocksDB keeps state on executor disks, so state size is not limited by executor memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_PARTITIONS = 200
_AQE_SETTING = "spark.sql.adaptive.enabled"
_launch_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """The cached rows of one micro-batch. A retried batch has the same rows, number and name.

    ``number`` is the sequential batch ID within a consumer; ``name`` is unique across consumers.
    """

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class Consumer:
    """The storage location, start position and trigger of a streaming job.

    ``folder`` holds the job's checkpoint and tables; relaunching with the same folder resumes it.
    ``start`` applies when there is no checkpoint and must not change after the first run. By
    default, alerting jobs start at the latest offsets and all other jobs at the earliest.
    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped; without one, it
    processes the available data and terminates.
    """

    spark: SparkSession
    folder: str
    start: StartPosition | None = None
    interval: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def payments(
        self, topic: Topic, default_start: StartPosition = EARLIEST
    ) -> DataFrame:
        """Return a stream of decoded payment messages."""
        return decode_payments(
            topic.stream(self.checkpoint, self.start or default_start)
        )

    def rates(self, topic: Topic) -> DataFrame:
        """Return a stream of decoded rate messages."""
        return decode_rates(topic.stream(self.checkpoint, self.start or EARLIEST))

    def keyed_table(self, table: Table) -> KeyedFolder:
        """Return a keyed table owned by this job, for upserts."""
        return KeyedFolder(self.spark, self.folder, table)

    def append_table(self, table: Table) -> AppendOnlyFolder:
        """Return an append-only table owned by this job."""
        return AppendOnlyFolder(self.spark, self.folder, table)

    def launch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        mode: str = "update",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start the query. ``process_batch`` gets each non-empty batch and must be idempotent."""
        # Spark disables AQE for stateful streams, but the work inside foreachBatch can still use it.
        aqe_settings = {_AQE_SETTING: self.spark.conf.get(_AQE_SETTING)}

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with cached(batch_df):
                if batch_df.count():
                    with session_settings(
                        batch_df.sparkSession, aqe_settings
                    ), short_lived_tables():
                        process_batch(
                            MicroBatch(
                                batch_df, batch_id, f"{query_id}-{batch_id:010d}"
                            )
                        )

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(run_batch)
        if self.interval:
            writer = writer.trigger(processingTime=self.interval)
        else:
            writer = writer.trigger(availableNow=True)
        # A query snapshots the session config when it starts.
        with _launch_lock, session_settings(
            self.spark, self._unset_defaults(large_state)
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def _unset_defaults(self, large_state: bool) -> dict[str, str]:
        # The state partition count cannot change after the first run, which on a cluster may
        # start before the executors have registered.
        n_partitions = self.spark.sparkContext.defaultParallelism
        if not is_local(self.spark):
            n_partitions = max(n_partitions, _MIN_CLUSTER_PARTITIONS)
        defaults = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            **UNCOMPRESSED_CACHE_SETTINGS,
        }
        if large_state:
            defaults |= _ROCKSDB_STATE_SETTINGS
        return {
            key: value
            for key, value in defaults.items()
            if not self.spark.conf.get(key, None)
        }
