"""Test table folders, the warehouse, topics and the shared checkpoint directory."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paytide import runtime
from paytide.schemas import PAYMENTS, PRODUCTS, Table
from paytide.sources import files
from paytide.sources.folders import AppendOnlyFolder, KeyedFolder, VersionedFolder
from paytide.sources.topics import LATEST, FolderTopic, KafkaTopic, from_kafka_records
from paytide.sources.warehouse import Warehouse
from tests.awkward import DST_GAP_TIME
from tests.builders import DAY, at, make_df, payment, product, write_tables
from tests.compare import get_physical_plan, collect_rows, collect_values

COUNTS = Table.of("counts", key=("name",), name="string", n="int")


def counts(spark, **values: int):
    return make_df(
        spark, COUNTS, [{"name": name, "n": n} for name, n in values.items()]
    )


def collect_sorted_counts(df) -> list[tuple]:
    return sorted(collect_values(df, "name", "n"))


def test_append_is_idempotent_per_batch_name(spark, tmp_path):
    table = AppendOnlyFolder(spark, str(tmp_path), COUNTS)
    assert collect_sorted_counts(table.read()) == []
    for batch_name, n in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(counts(spark, a=n), batch_name)
    assert collect_sorted_counts(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_counts(table.read_batch("second")) == [("a", 2)]


def test_append_rejects_batch_name_with_path_separator(spark, tmp_path):
    with pytest.raises(ValueError, match="Batch name"):
        AppendOnlyFolder(spark, str(tmp_path), COUNTS).append(
            counts(spark, a=1), "2024/01"
        )


def test_uncommitted_writes_are_ignored_and_overwritten(spark, tmp_path):
    append_only_table = AppendOnlyFolder(spark, str(tmp_path), COUNTS)
    versioned_table = VersionedFolder(spark, str(tmp_path / "other"), COUNTS)
    versioned_table.replace(counts(spark, a=1))
    uncommitted_writer = counts(spark, half=0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{append_only_table.path}/_staged/batch-x")
    uncommitted_writer.parquet(f"{versioned_table.path}/version-0000000002")
    assert FolderTopic(spark, append_only_table.path).read().isEmpty()
    assert (
        collect_sorted_counts(append_only_table.read()),
        collect_sorted_counts(versioned_table.read()),
    ) == ([], [("a", 1)])

    append_only_table.append(counts(spark, whole=1), "x")
    versioned_table.replace(versioned_table.read().withColumn("n", F.col("n") + 1))
    assert (
        collect_sorted_counts(append_only_table.read()),
        collect_sorted_counts(versioned_table.read()),
    ) == ([("whole", 1)], [("a", 2)])


def test_earlier_versions_stay_readable(spark, tmp_path):
    table = VersionedFolder(spark, str(tmp_path), COUNTS)
    with pytest.raises(FileNotFoundError):
        table.read()
    for n in (10, 20):
        table.replace(counts(spark, a=n))
    assert table.versions() == [1, 2]
    assert (
        collect_sorted_counts(table.read(1)),
        collect_sorted_counts(table.read()),
    ) == ([("a", 10)], [("a", 20)])


def create_daily_payments_df(spark, id_prefix: str, *day_offsets: int):
    return make_df(
        spark,
        PAYMENTS,
        [payment(f"{id_prefix}{n}", txn_ts=at(days=n)) for n in day_offsets],
    )


def test_keyed_table_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    table = KeyedFolder(spark, str(tmp_path), PAYMENTS)
    table.upsert(create_daily_payments_df(spark, "a", 0, 1), 0)
    unaffected_files = table.read([at(days=1).date()]).inputFiles()
    table.upsert(create_daily_payments_df(spark, "b", 0), 1)
    for _ in range(2):
        table.replace(table.read([DAY]).withColumn("amount", F.col("amount") + 1), 2)
    amounts = sorted(collect_values(table.read(), "transaction_id", "amount"))
    assert amounts == [("a0", 1001), ("a1", 1000), ("b0", 1001)]
    assert (
        len(unaffected_files) == 1 and unaffected_files[0] in table.read().inputFiles()
    )


def test_append_partitions_by_day_and_recovers_from_partial_failure(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_move = files.move

    def move_then_fail(*args) -> None:
        original_move(*args)
        raise OSError("made-up crash")

    warehouse.append(PAYMENTS, create_daily_payments_df(spark, "a", -80, 0, 1), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(files, "move", move_then_fail)
        warehouse.append(PAYMENTS, create_daily_payments_df(spark, "b", 0, 1), "second")
    for _ in range(2):
        warehouse.append(PAYMENTS, create_daily_payments_df(spark, "b", 0, 1), "second")

    day_df = warehouse.read(PAYMENTS, [DAY])
    assert sorted(collect_values(day_df, "transaction_id")) == ["a0", "b0"]
    assert [path.split("/")[-2] for path in day_df.inputFiles()] == [f"day={DAY}"] * 2
    parquet_df = spark.read.parquet(f"{tmp_path}/payments")
    assert warehouse.read(PAYMENTS).count() == parquet_df.count() == 5


def test_warehouse_does_not_modify_seed_data(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path / "seed", payments=[payment("old")], products=[product("old")]
    )
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "seed").iterdir()
    }
    warehouse = Warehouse(spark, str(tmp_path / "root"), seed_dir)
    warehouse.append(
        PAYMENTS, make_df(spark, PAYMENTS, [payment("new", txn_ts=at(days=1))]), "b"
    )
    warehouse.replace(PRODUCTS, make_df(spark, PRODUCTS, [product("new")]))

    assert sorted(collect_values(warehouse.read(PAYMENTS), "transaction_id")) == [
        "new",
        "old",
    ]
    assert collect_values(warehouse.read(PAYMENTS, [DAY]), "transaction_id") == ["old"]
    assert collect_values(warehouse.read(PRODUCTS), "product_id") == ["new"]
    assert {
        path: path.read_bytes() for path in (tmp_path / "seed").iterdir()
    } == original_contents


def test_folder_topic_publish_is_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic")).create()
    assert topic.read().isEmpty()
    for _ in range(2):
        topic.publish(counts(spark, a=1, b=2).toDF("msg_key", "msg_value"), "only")
    assert sorted(collect_values(topic.read(), "msg_key", "msg_value")) == [
        ("a", "1"),
        ("b", "2"),
    ]
    topic.publish(counts(spark, c=3, d=4).toDF("msg_key", "msg_value"), "next")
    assert len(set(collect_values(topic.read(), "msg_partition", "msg_offset"))) == 4


@pytest.mark.parametrize(("kilobytes", "is_spread"), [(1, False), (4_000, True)])
def test_single_file_is_repartitioned_unless_tiny(
    spark, tmp_path, kilobytes, is_spread
):
    (tmp_path / "input").write_bytes(bytes(1024 * kilobytes))
    df = files.repartition_if_small(
        spark.range(9, numPartitions=1), str(tmp_path), "id"
    )
    assert ("Exchange" in get_physical_plan(df)) == is_spread


def test_kafka_records_convert_to_messages_with_utc_arrival_times(spark):
    records_df = spark.sql(
        "SELECT binary('k') key, binary('é') value, 2 partition, 7L offset, "
        "TIMESTAMP '2024-03-10 02:30:00Z' timestamp"
    )
    assert collect_rows(from_kafka_records(records_df)) == [
        {
            "msg_offset": 7,
            "msg_partition": 2,
            "msg_key": "k",
            "msg_value": "é",
            "received_at": DST_GAP_TIME,
        }
    ]


def test_kafka_options(spark):
    topic = KafkaTopic(
        spark, "broker:9092", "payments", 500, {"kafka.compression.type": "zstd"}
    )
    assert topic.reader_options(LATEST)["startingOffsets"] == "latest"
    timestamp_options = topic.reader_options(datetime(1970, 1, 2))
    assert (
        timestamp_options["startingTimestamp"] == "86400000"
        and "startingOffsets" not in timestamp_options
    )
    assert timestamp_options["maxOffsetsPerTrigger"] == "500"
    assert (
        topic.writer_options().items()
        >= {
            "kafka.acks": "all",
            "kafka.compression.type": "zstd",
        }.items()
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = runtime.materialize(counts(spark, a=1))
    assert all(
        spark.conf.get(runtime.CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_counts(materialized_df) == [("a", 1)]


def test_short_lived_tables_deletes_only_tables_created_in_its_scope(spark):
    outer_df = runtime.materialize(counts(spark, a=1))
    with runtime.short_lived_tables():
        (scoped_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(outer_df)
        )
        assert collect_sorted_counts(scoped_df) == [("a", 1)]
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert collect_sorted_counts(outer_df) == [("a", 1)]


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(runtime.materialize(counts(spark, a=1)))
        return intermediate_dfs[0]

    assert collect_sorted_counts(runtime.materialize_with_cleanup(build)) == [("a", 1)]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_propagates_exceptions(spark):
    assert runtime.run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
