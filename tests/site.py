"""Streaming test environment with topics, a warehouse, and a consumer that simulates crashes."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from paytide.schemas import MESSAGE_LOG
from paytide.sources.topics import EARLIEST, FolderTopic
from paytide.sources.warehouse import Warehouse
from paytide.streaming.consumer import Consumer
from tests.awkward import build_edge_case_tables
from tests.builders import make_arrow_table

# Arrival-time cutoffs, chosen to split resends, bursts, sessions, hours and quotes across batches.
CUTOFF_TIMES = (
    datetime(2024, 1, 17, 3, 0, 1),
    datetime(2024, 1, 17, 8, 5),
    datetime.max,
)


class CrashingConsumer(Consumer):
    """Consumer that fails after writing a batch's output, before the checkpoint is committed."""

    def launch(self, stream, batch_handler, *args, **options):
        def process_then_crash(batch):
            batch_handler(batch)
            raise OSError("made-up crash")

        return super().launch(stream, process_then_crash, *args, **options)


class StreamingTestEnvironment:
    """Incrementally populated topics, a warehouse, and a consumer with a checkpoint directory."""

    def __init__(self, spark, folder: Path, seed: str | None = None):
        self.payments, self.rates, self.alerts = (
            FolderTopic(spark, str(folder / name)).create()
            for name in ("payments", "rates", "alerts")
        )
        self.warehouse = Warehouse(spark, str(folder / "warehouse"), seed)
        self.consumer = Consumer(spark, str(folder / "consumer"), EARLIEST)

    def deliver(self, topic: FolderTopic, messages: list[dict]) -> None:
        """Publish messages atomically by writing a hidden file and then renaming it."""
        filename = f"{len(list(Path(topic.path).iterdir()))}.parquet"
        staging_path = Path(topic.path, f".{filename}")
        pyarrow.parquet.write_table(
            make_arrow_table(MESSAGE_LOG, messages), staging_path
        )
        staging_path.rename(staging_path.with_name(filename))

    def deliveries(self):
        """Publish the edge-case message logs in batches, yielding after each batch."""
        tables, start_time = build_edge_case_tables(), datetime.min
        for end_time in CUTOFF_TIMES:
            for topic, name in (
                (self.payments, "payment_messages"),
                (self.rates, "rate_messages"),
            ):
                self.deliver(
                    topic,
                    [
                        row
                        for row in tables[name]
                        if start_time <= row["received_at"] < end_time
                    ],
                )
            start_time = end_time
            yield

    def consume_with_stops(self, start_query, consumer: Consumer | None = None) -> None:
        """Run the query after each published batch, with a crash and retry on the second."""
        consumer = consumer or self.consumer
        for batch_index, _ in enumerate(self.deliveries()):
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query(CrashingConsumer(**vars(consumer))).awaitTermination()
            start_query(consumer).awaitTermination()
