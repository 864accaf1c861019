"""Message topics backed by Kafka or a folder of Parquet files.

Both backends return the ``schemas.MESSAGE_LOG`` columns and publish ``msg_key`` and ``msg_value``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.functions.times import timestamp
from paytide.schemas import ARRIVAL_ORDER, MESSAGE_LOG, Table
from paytide.sources import files
from paytide.sources.folders import AppendOnlyFolder

EARLIEST = "earliest"
LATEST = "latest"

# Start position when there is no checkpoint: earliest or latest offset, or an arrival time (UTC).
StartPosition = Literal["earliest", "latest"] | datetime

# monotonically_increasing_id() uses its lower 33 bits for the row number within a partition.
_OFFSETS_PER_BATCH = 1 << 33
# Maximum number of files a query plan prunes by path. Remaining files are filtered row by row.
_MAX_LISTED_FILES = 10_000


class Topic(Protocol):
    """A named log of keyed messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, checkpoint: str, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream messages for the consumer whose progress is stored in ``checkpoint``."""

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish a named batch of messages with at-least-once semantics on retry."""


def _as_utc(instant: Column) -> Column:
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")
    return timestamp(datetime(1970, 1, 1)) + since_epoch


def _is_from_files(paths: list[str]) -> Column:
    """Match rows from the given ``inputFiles`` paths. Scan metadata omits an empty URI host."""
    return F.col("_metadata.file_path").isin(
        [path.replace(":///", ":/", 1) for path in paths]
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message log schema, with arrival times in UTC."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        _as_utc(F.col("timestamp")).alias("received_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; retried batches may produce duplicates."""

    spark: SparkSession
    servers: str
    name: str
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, start: StartPosition = EARLIEST) -> dict[str, str]:
        """Return the connector options for consuming the topic."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            # Split offset ranges by size so that a hot key's partition is read by multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if isinstance(start, datetime):
            millis = int(start.replace(tzinfo=timezone.utc).timestamp() * 1000)
            options["startingTimestamp"] = str(millis)
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = start
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing, with acks from all in-sync replicas."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        return {**options, **self.options}

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self, checkpoint: str, start: StartPosition = EARLIEST) -> DataFrame:
        records = self.spark.readStream.load(
            format="kafka", **self.reader_options(start)
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame, batch: str) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(format="kafka", mode="append", **self.writer_options())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or folder. Publishing is idempotent per batch.

    By default a micro-batch reads all available files, so rows and files may be in any order.
    Set ``max_files_per_batch`` only if newer files contain newer messages. Streams exclude
    messages received at or after ``until``.
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None
    until: datetime | None = None

    def create(self) -> FolderTopic:
        """Create the topic if missing, so that it can be read before anything is published."""
        files.make_folder(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(MESSAGE_LOG.ddl).option(
            "recursiveFileLookup", "true"
        )
        return self._spread(reader.parquet(self.path))

    def stream(self, checkpoint: str, start: StartPosition = EARLIEST) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_LOG.ddl).option(
            "recursiveFileLookup", "true"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # The file stream source accepts a single file only if its path is a glob pattern.
        parent, name = self._parent_and_name()
        messages = reader.parquet(f"{parent}/{{{name}}}")
        if self.until:
            messages = messages.filter(F.col("received_at") < timestamp(self.until))
        if isinstance(start, datetime):
            messages = messages.filter(F.col("received_at") >= timestamp(start))
        elif start == LATEST:
            messages = messages.filter(self._after_first_start(checkpoint))
        return self._spread(messages)

    def publish(self, messages: DataFrame, batch: str) -> None:
        parent, name = self._parent_and_name()
        # Each attempt reserves an offset range above all previously reserved ranges.
        range_id = files.count_glob_matches(self.spark, f"{self.path}/_offsets/*") + 1
        files.write_text(self.spark, f"{self.path}/_offsets/{range_id}", batch)
        row_index = F.monotonically_increasing_id() % _OFFSETS_PER_BATCH
        metadata_cols = {
            "msg_partition": F.spark_partition_id(),
            "msg_offset": range_id * _OFFSETS_PER_BATCH + row_index,
            "received_at": _as_utc(F.current_timestamp()),
        }
        log = AppendOnlyFolder(self.spark, parent, Table(name, MESSAGE_LOG.fields))
        log.append(messages.withColumns(metadata_cols), batch)

    def _parent_and_name(self) -> tuple[str, str]:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return parent if separator else ".", name

    def _after_first_start(self, checkpoint: str) -> Column:
        """Match messages after the log end position checkpointed on the consumer's first start."""
        table = Table(
            f"end-of-{self._parent_and_name()[1]}", MESSAGE_LOG.pick(*ARRIVAL_ORDER)
        )
        offset_store = AppendOnlyFolder(self.spark, checkpoint, table)
        scanned_files = []
        if not offset_store.has("first-start"):
            log_df = self.read()
            # An interrupted start may have staged an end position that predates some of the files.
            if not offset_store.has_unfinished():
                scanned_files = log_df.inputFiles()
            offset_store.append(
                log_df.orderBy(*map(F.desc, ARRIVAL_ORDER)).limit(1), "first-start"
            )
        end = offset_store.read().first()
        if end is None:
            return F.lit(True)
        end_position = (
            timestamp(end.received_at),
            F.lit(end.msg_partition),
            F.lit(end.msg_offset),
        )
        is_new = F.struct(*ARRIVAL_ORDER) > F.struct(*end_position).cast(
            f"struct<{table.ddl}>"
        )
        # Files scanned for the end position contain no newer messages, so prune them by path.
        # Predicate pushdown cannot skip them: Spark ignores Parquet statistics for timestamp_ntz.
        return is_new & ~_is_from_files(scanned_files[:_MAX_LISTED_FILES])

    def _spread(self, messages: DataFrame) -> DataFrame:
        return files.repartition_if_small(
            messages, self.path, "msg_partition", "msg_offset"
        )
