"""Defaults for the predefined queries, each of which takes a SparkSession and a data directory.

A query that modifies or writes data is a trial run of the real job: it leaves the input directory
unchanged, writes to a new scratch path in the shared directory, and reads its result from there.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from paytide.exports.lake import Lake
from paytide.runtime import new_scratch_path
from paytide.schemas import PAYMENT_MESSAGES, RATE_MESSAGES
from paytide.sources.topics import EARLIEST, FolderTopic, StartPosition
from paytide.sources.warehouse import Warehouse, table_path
from paytide.streaming.consumer import Consumer

# Default dates and timestamps for query parameters.
BUSINESS_DAY = date(2024, 1, 15)
RUN_TIME = datetime(2024, 1, 16, 2)
EXPORT_DAYS = (date(2023, 12, 10), date(2024, 1, 15), date(2024, 1, 16))
ACCESS_DAYS = (
    date(2023, 11, 16),
    date(2023, 12, 10),
    date(2024, 1, 14),
    date(2024, 1, 24),
)
INGESTION_PAUSE = datetime(2024, 1, 28)
REPLAY_START = datetime(2024, 1, 17)
TRAINING_END = datetime(2024, 1, 1)

# Not secure: only makes trial runs of the masking jobs reproducible. The jobs have no default.
PUBLIC_SECRET = "for-trial-runs-only"


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the tables in ``data_dir``."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create a data lake at a new scratch path."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_consumer(spark: SparkSession, start: StartPosition = EARLIEST) -> Consumer:
    """Create a consumer with no prior checkpoint that processes the available data and stops."""
    return Consumer(spark, new_scratch_path(spark, "consumer"), start)


def create_scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create a scratch topic to publish to."""
    return FolderTopic(spark, new_scratch_path(spark, "topic")).create()


def get_payment_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a topic backed by the payment messages in ``data_dir``."""
    return FolderTopic(spark, table_path(data_dir, PAYMENT_MESSAGES))


def get_rate_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a topic backed by the rate messages in ``data_dir``."""
    return FolderTopic(spark, table_path(data_dir, RATE_MESSAGES))
