"""Shared CLI options and helpers that build library objects from them."""

from __future__ import annotations

import json
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property
from pathlib import Path
from typing import Any, TypeVar

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

from paytide.exports.lake import Lake
from paytide.ingest.rules import DEFAULT_RULES, RuleSet
from paytide.runtime import build_session
from paytide.schemas import Table
from paytide.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from paytide.sources.warehouse import Warehouse, read_table
from paytide.streaming.consumer import Consumer

_KAFKA_SCHEME = "kafka://"
_TOPIC_FORMATS = f"{_KAFKA_SCHEME}HOST:PORT/NAME, or a folder"
_MAX_DISPLAY_ROWS = 50

_Choice = TypeVar("_Choice")


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _start(text: str) -> StartPosition:
    return text if text in (EARLIEST, LATEST) else _moment(text)


def _file_text(path: str) -> str:
    try:
        return Path(path).read_text("utf-8").strip()
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error


def _properties(path: str) -> dict[str, str]:
    return dict(line.split("=", 1) for line in _file_text(path).splitlines() if line)


def _rule_set(path: str) -> RuleSet:
    return RuleSet(**json.loads(_file_text(path)))


def _option(text: str, **kwargs: Any) -> dict[str, Any]:
    return {"help": text, **kwargs}


def _required_option(text: str, **kwargs: Any) -> dict[str, Any]:
    return _option(text, required=True, **kwargs)


OPTIONS: dict[str, dict[str, Any]] = {
    "name": _option("as shown by the list command"),
    "statement": _option("a Spark SQL statement"),
    # Input and output locations
    "--data": _required_option(
        "a folder of tables, each named TABLE.parquet, or a warehouse"
    ),
    "--warehouse": _required_option(
        "the folder in which the stored tables keep their changes"
    ),
    "--seed": _option("a read-only folder of tables that the warehouse starts from"),
    "--lake": _required_option("the root folder of the exports"),
    "--output": _required_option("the folder to write to"),
    "--save": _option(
        "write the result to this new Parquet folder instead of showing it"
    ),
    "--catalog": _required_option(
        "the day's catalogue CSV file, or a folder of its parts"
    ),
    "--inbox": _required_option(
        "a folder with the files of each day under feed_date=YYYY-MM-DD"
    ),
    "--model": _required_option("the folder of the saved model"),
    "--encrypted": _required_option("a folder that encrypt-phones wrote"),
    "--jdbc-url": _required_option("the operational database"),
    # Dates and timestamps
    "--day": _required_option(
        "the business day, as YYYY-MM-DD", type=date.fromisoformat
    ),
    "--days": _option("default: the whole history", nargs="+", type=date.fromisoformat),
    "--now": _option(
        "the time to stamp rows with; jobs default to the present", type=_moment
    ),
    "--since": _required_option(
        "the time from which payments are scored", type=_moment
    ),
    # Streaming
    "--payments": _required_option(f"the payment topic: {_TOPIC_FORMATS}"),
    "--rates": _required_option(f"the rate topic: {_TOPIC_FORMATS}"),
    "--alerts": _required_option(f"the alert topic: {_TOPIC_FORMATS}"),
    "--progress": _required_option(
        "the folder for this job's progress and tables; reuse it to resume"
    ),
    "--start": _option(
        "earliest, latest or a time of arrival; default: latest where alerts are raised",
        type=_start,
    ),
    "--interval": _option(
        "run until stopped, with a batch this often; default: drain and end"
    ),
    "--max-batch": _option(
        "the most Kafka messages, or files of a folder, in a batch", type=int
    ),
    # Local files
    "--rules": _option(
        "a JSON file of rule thresholds", type=_rule_set, default=DEFAULT_RULES
    ),
    "--kafka-options": _option(
        "a file of KEY=VALUE options", type=_properties, default={}
    ),
    "--jdbc-options": _option(
        "a file of KEY=VALUE options", type=_properties, default={}
    ),
    "--secret-file": _required_option(
        "a file that holds the secret", type=_file_text, dest="secret"
    ),
    # Miscellaneous
    "--delivery": _required_option(
        "a name for this set of loads; a rerun must use the same"
    ),
    "--database-names": _option(
        "use the operational database's names", action="store_true"
    ),
}

TOPIC_OPTIONS = ("--kafka-options", "--max-batch")
CONSUMER_OPTIONS = ("--progress", "--start", "--interval", *TOPIC_OPTIONS)


@dataclass
class Invocation:
    """The parsed arguments of one command. The Spark session is initialized lazily."""

    args: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        try:
            return SparkSession.active()
        except PySparkRuntimeError:
            return build_session()

    @property
    def now(self) -> datetime:
        return self.args.now or datetime.now(timezone.utc).replace(tzinfo=None)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, self.args.warehouse)

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @property
    def consumer(self) -> Consumer:
        return Consumer(
            self.spark, self.args.progress, self.args.start, self.args.interval
        )

    def topic(self, option: str) -> Topic:
        """Return the topic specified by an option such as ``payments``."""
        location = getattr(self.args, option)
        max_batch = self.args.max_batch
        if location.startswith(_KAFKA_SCHEME):
            servers, name = location.removeprefix(_KAFKA_SCHEME).split("/")
            return KafkaTopic(
                self.spark, servers, name, max_batch, self.args.kafka_options
            )
        return FolderTopic(self.spark, location, max_batch)

    def input(self, table: Table) -> DataFrame:
        """Read a table from the ``--data`` directory."""
        return read_table(self.spark, self.args.data, table)

    def named(self, choices: Mapping[str, _Choice]) -> _Choice:
        """Look up the ``name`` argument in ``choices``, exiting if it is unknown."""
        if self.args.name not in choices:
            raise SystemExit(f"Unknown name {self.args.name!r}; see the list command")
        return choices[self.args.name]

    def present(self, result: DataFrame) -> None:
        """Write the result as Parquet if ``--save`` is set; otherwise show its first rows."""
        if self.args.save:
            result.write.parquet(self.args.save)
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)


Run = Callable[[Invocation], None]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler function."""

    run: Run
    options: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.run.__name__.strip("_").replace("_", "-")


def command(*options: str, optional: tuple[str, ...] = ()) -> Callable[[Run], Command]:
    """Return a decorator that turns a function into a subcommand with the given ``OPTIONS``."""
    return lambda handler: Command(handler, options, optional)
