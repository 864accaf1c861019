"""Tests for the output and idempotency of scheduled jobs."""

from __future__ import annotations

from datetime import date, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytide.catalog.feed import HEADER
from paytide.exports import catalog, stats
from paytide.exports.lake import Lake
from paytide.functions.fields import external_names
from paytide.plans import (
    daily_export,
    history_load,
    ingest_to_stats,
    nightly,
    reporting,
    snapshot,
)
from paytide.schemas import (
    DAILY_STATS,
    FX_RATES,
    PAYMENT_IMPORTS,
    PAYMENTS,
    PRODUCTS,
    RATE_IMPORTS,
    STORED_TABLES,
)
from paytide.sources.database import Database
from paytide.sources.topics import EARLIEST
from paytide.sources.warehouse import Warehouse, read_table, read_tables
from paytide.trial import RUN_TIME
from tests.builders import DAY, at, log, payment, payment_json, write_tables
from tests.compare import (
    QUERIES,
    assert_same_rows,
    collect_by_key,
    data_files,
    run_reference_sql,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tests.site import StreamingTestEnvironment


@pytest.fixture
def warehouse(spark, tmp_path, awkward) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), awkward)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def test_nightly_batch_is_idempotent_after_failed_export(
    spark, warehouse, lake, tmp_path
):
    class UnreachableLake(Lake):
        def replace_day(self, *args):
            raise OSError("made-up outage")

    catalog_path = tmp_path / "catalogue.csv"
    catalog_path.write_text(
        "\n".join(
            [HEADER, "p1,Pot,,7500,,,", "new,Pan,,1,,,", "new,Pan,,2,,,", "broken"]
        )
    )

    def collect_outputs() -> list[list[dict]]:
        output_dfs = [
            warehouse.read(PRODUCTS),
            warehouse.read(DAILY_STATS),
            lake.read(catalog.PRICED_FEEDS),
            stats.read_stats(lake, stats.NIGHTLY_STATS),
            spark.read.parquet(nightly.get_quarantine_folder(warehouse)).select(
                "reason", "line_text"
            ),
        ]
        return [sorted(collect_rows(df), key=repr) for df in output_dfs]

    batch_result = nightly.run_daily_batch(
        warehouse, lake, str(catalog_path), DAY, RUN_TIME
    )
    assert batch_result == (Decimal("0.00167"), 1, 1, 1)
    first_outputs = collect_outputs()
    _, stored_stats, feed_rows, (exported_stats,), rejected_rows = first_outputs
    assert_same_rows(
        stored_stats, run_reference_sql(warehouse.seed, "daily_stats_upsert")
    )
    assert {name: exported_stats[name] for name in DAILY_STATS.columns} in stored_stats
    assert [row["product_id"] for row in feed_rows] == ["new", "new", "p1"]
    assert rejected_rows == [{"reason": "bad_shape", "line_text": "broken"}]

    with pytest.raises(OSError, match="made-up outage"):
        nightly.run_daily_batch(
            warehouse,
            UnreachableLake(spark, lake.root),
            str(catalog_path),
            DAY,
            RUN_TIME,
        )
    assert (
        nightly.run_daily_batch(warehouse, lake, str(catalog_path), DAY, RUN_TIME)
        == batch_result
    )
    assert collect_outputs() == first_outputs


def test_corrected_file_clears_quarantine_for_its_day(spark, warehouse, lake, tmp_path):
    catalog_path = tmp_path / "catalogue.csv"
    for text in ("broken", ""):
        catalog_path.write_text(text)
        nightly.run_daily_batch(warehouse, lake, str(catalog_path), DAY, RUN_TIME)
    assert spark.read.parquet(nightly.get_quarantine_folder(warehouse)).isEmpty()


def test_nightly_batch_fails_before_writing_when_file_is_missing(
    spark, warehouse, lake, tmp_path, empty
):
    with pytest.raises(FileNotFoundError):
        nightly.run_daily_batch(
            warehouse, lake, str(tmp_path / "absent.csv"), DAY, RUN_TIME
        )
    assert data_files(tmp_path) == []
    with pytest.raises(FileNotFoundError):
        QUERIES["daily_batch_job"](spark, empty)


def test_daily_export_rerun_preserves_other_partitions(warehouse, lake):
    days = [date(2024, 1, 14), DAY]
    for day in days:
        daily_export.run_daily_export(warehouse, lake, day)
    manifest = collect_rows(daily_export.build_export_manifest(lake, days))
    files_before = set(data_files(lake.root))

    daily_export.run_daily_export(warehouse, lake, DAY)
    assert_same_rows(
        collect_rows(daily_export.build_export_manifest(lake, days)), manifest
    )
    assert files_before & set(data_files(lake.root)) == {
        path for path in files_before if "day=14" in path.parts
    }


def test_bulk_loads_are_atomic_and_idempotent(spark, warehouse, awkward):
    import_dfs = read_tables(spark, awkward, PAYMENT_IMPORTS, RATE_IMPORTS)
    for run_time in (RUN_TIME, at(days=9)):
        report_df = history_load.load_history(
            warehouse, *import_dfs, "spring", run_time
        )
        assert_same_rows(
            collect_rows(report_df), run_reference_sql(awkward, "history_load_job")
        )

    inserted_df = warehouse.additions(PAYMENTS).read()
    assert sorted(
        collect_values(inserted_df, "transaction_id", "amount", "created_at")
    ) == [
        ("I1", Decimal("9999999999999.99"), RUN_TIME),
        ("i1", Decimal("1.01"), RUN_TIME),
        ("i2", Decimal("-2.68"), RUN_TIME),
    ]
    assert (
        collect_values(warehouse.additions(FX_RATES).read(), "rate")
        == [Decimal("0.001665")] * 5
    )
    rejected_df = warehouse.additions(history_load.PAYMENT_REJECTS).read()
    assert set(
        collect_values(rejected_df, "load_id", "transaction_id", "fault", "conflict")
    ) == {
        (1, "stored", None, "already_stored"),
        (2, "i3", None, "in_earlier_load"),
        (3, "i5", None, "repeated_in_load"),
        (4, "i6", "bad_number", None),
        (4, "i7", "bad_number", None),
        (5, None, "missing_field", None),
        (5, "i1", "bad_number", "in_earlier_load"),
        (5, "i9", "too_long", None),
    }


def ingest(env: StreamingTestEnvironment, warehouse: Warehouse) -> None:
    stream_args = env.payments, env.rates, env.alerts, env.consumer.folder
    ingest_to_stats.run_ingest_to_stats(
        warehouse, *stream_args, RUN_TIME, start=EARLIEST
    )


def test_stats_and_exports_support_full_date_range(spark, tmp_path):
    days = [date.min, date(1582, 10, 10), date.max]
    timestamps = [datetime.combine(day, time.min) for day in days]
    data_dir = write_tables(
        tmp_path,
        payments=[
            payment(f"stored {txn_ts}", txn_ts=txn_ts, created_at=at())
            for txn_ts in timestamps
        ],
        payment_messages=log(
            *(payment_json(f"sent {txn_ts}", txn_ts) for txn_ts in timestamps)
        ),
    )
    stats_df = QUERIES["ingest_to_daily_stats_job"](spark, data_dir)
    assert sorted(collect_values(stats_df, "stat_date", "n_payments")) == [
        (day, 2) for day in days
    ]
    export_summary_df = QUERIES["lake_backfill_and_rerun"](spark, data_dir)
    actual = collect_values(export_summary_df, "day", "n_final", "rewritten")
    assert sorted(actual) == [(day, 1, day < DAY) for day in days]


def test_stats_recover_after_crash_between_ingestion_and_refresh(
    spark, awkward, tmp_path, monkeypatch
):
    env = StreamingTestEnvironment(spark, tmp_path, awkward)

    def simulate_crash(*args) -> None:
        raise OSError("made-up crash")

    deliveries = env.deliveries()
    next(deliveries)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(ingest_to_stats, "refresh_daily_stats", simulate_crash)
        ingest(env, env.warehouse)
    list(deliveries)
    ingest(env, env.warehouse)

    initial_stats = collect_by_key(read_table(spark, awkward, DAILY_STATS), "stat_date")
    upserted_stats = {
        row["stat_date"]: initial_stats.get(row["stat_date"], {"created_at": RUN_TIME})
        | row
        for row in run_reference_sql(awkward, "ingest_to_daily_stats_job")
    }
    assert (
        collect_by_key(env.warehouse.read(DAILY_STATS), "stat_date")
        == initial_stats | upserted_stats
    )


def test_ingestion_resumes_after_warehouse_compaction(spark, awkward, tmp_path):
    env = StreamingTestEnvironment(spark, tmp_path, awkward)
    warehouse = env.warehouse
    for batch_index, _ in enumerate(env.deliveries()):
        if batch_index == 1:
            snapshot.take_snapshot(warehouse, f"{tmp_path}/compacted")
            warehouse = Warehouse.create(
                spark, f"{tmp_path}/next", f"{tmp_path}/compacted"
            )
        else:
            ingest(env, warehouse)

    stats_by_date = collect_by_key(
        warehouse.read(DAILY_STATS).drop("created_at"), "stat_date"
    )
    expected = run_reference_sql(awkward, "ingest_to_daily_stats_job")
    assert [stats_by_date[row["stat_date"]] for row in expected] == expected


def test_report_refreshes_overwrite_output_tables(spark, warehouse, tmp_path):
    output_dir = str(tmp_path / "output")
    empty_warehouse = Warehouse(spark, str(tmp_path / "nothing"))
    panels = reporting.refresh_dashboard(warehouse, output_dir, DAY)
    assert_same_rows(
        collect_rows(panels["kpis"].drop("day", "row_no")),
        run_reference_sql(warehouse.seed, "day_kpis"),
    )
    assert {"anomaly_type", "severity", "country", "detected_at"} <= set(
        panels["anomalies"].columns
    )
    empty_panels = reporting.refresh_dashboard(empty_warehouse, output_dir, DAY)
    assert [panel.count() for panel in empty_panels.values()] == [1, 0, 0, 0, 0]

    sections = reporting.refresh_analysis(warehouse, str(tmp_path / "analysis"))
    reference_queries = {
        "totals": "global_stats",
        "anomaly_matrix": "anomaly_pivot",
        "categories": "category_summary",
    }
    for section, query_name in reference_queries.items():
        assert_same_rows(
            collect_rows(sections[section]),
            run_reference_sql(warehouse.seed, query_name),
        )


def test_snapshot_preserves_all_rows_and_enables_partition_pruning(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path / "snapshot")
    snapshot.take_snapshot(warehouse, output_dir)
    for table in STORED_TABLES:
        assert_same_rows(
            collect_rows(read_table(spark, output_dir, table)),
            collect_rows(warehouse.read(table)),
        )
    kpis_df = QUERIES["day_kpis"](spark, output_dir)
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(kpis_df)
    assert_same_rows(
        collect_rows(kpis_df), run_reference_sql(warehouse.seed, "day_kpis")
    )


@pytest.mark.parametrize("job", [snapshot.take_snapshot, reporting.refresh_analysis])
def test_job_does_not_overwrite_tables_it_did_not_write(
    spark, warehouse, tmp_path, job
):
    existing_dir = write_tables(tmp_path / "foreign", payments=[payment("t")])
    with pytest.raises(FileExistsError):
        job(warehouse, existing_dir)
    assert collect_values(
        read_table(spark, existing_dir, PAYMENTS), "transaction_id"
    ) == ["t"]


def test_jdbc_reads_are_range_partitioned(spark, generated, tmp_path):
    # Spark's bundled Derby runs in-process and does not open a port.
    url = "jdbc:derby:memory:marketplace;create=true"
    source_dirs = {PAYMENTS: generated, FX_RATES: write_tables(tmp_path)}
    for table, source_dir in source_dirs.items():
        source_df = read_table(spark, source_dir, table)
        external_df = source_df.withColumnsRenamed(external_names(table.fields))
        external_df = external_df.withColumn("id", F.monotonically_increasing_id())
        external_df.toDF(*map(str.upper, external_df.columns)).write.jdbc(
            url, table.external_name
        )
        assert_same_rows(
            collect_rows(Database(spark, url, connections=3).read(table)),
            collect_rows(source_df),
        )
    assert (
        Database(spark, url, connections=3).read(PAYMENTS).rdd.getNumPartitions() == 3
    )
