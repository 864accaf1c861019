"""Tests for data lake exports, verified with Python's standard CSV and JSON readers."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from paytide.catalog import feed, pricing
from paytide.exports import anomalies, catalog, payments, stats
from paytide.exports.lake import Lake
from paytide.schemas import ANOMALIES, CATALOG_LINES, DAILY_STATS, PAYMENTS
from paytide.trial import create_scratch_lake
from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import DAY, anomaly, at, make_df, lines, payment, stats_row
from tests.compare import data_files, collect_values

DAY_PARTITION_PATH = "year=2024/month=01/day=15"
SNAPSHOT_HEADER = (
    "transaction_id,montant,devise,methode_paiement,pays,"
    "timestamp_transaction,statut,client_id,produit_id"
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path))


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in data_files(directory):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_multipart_json(directory: Path) -> dict:
    return json.loads(b"".join(path.read_bytes() for path in data_files(directory)))


def documents(directory: Path) -> list:
    return [
        json.loads(line)
        for path in data_files(directory)
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "export", [lambda *args: payments.export_day(*args, DAY), payments.export_all_days]
)
def test_snapshot_is_sorted_by_time_across_files_and_omits_phone_numbers(
    spark, lake, tmp_path, export
):
    rows = [payment(f"t{n:03d}", txn_ts=at(minutes=n // 3)) for n in range(200)]
    export(lake, make_df(spark, PAYMENTS, rows[::-1]))
    partition_dir = tmp_path / "paiements" / DAY_PARTITION_PATH
    assert len(data_files(partition_dir)) > 1
    assert [row["transaction_id"] for row in read_csv_rows(partition_dir)] == [
        row["transaction_id"] for row in rows
    ]
    for text in map(Path.read_text, data_files(partition_dir)):
        assert text.startswith(SNAPSHOT_HEADER + "\n") and "+221" not in text


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text(alphabet=' ,"\\#\r\n\taé😀', min_size=1, max_size=5),
        min_size=60,
        max_size=100,
        unique=True,
    )
)
@example(['"\x00', '\x00a"', "\ufeff", "null", "transaction_id"])
def test_snapshot_round_trips_arbitrary_strings(spark, texts):
    lake = create_scratch_lake(spark)
    payments.export_day(
        lake, make_df(spark, PAYMENTS, [payment(t, product_id=t) for t in texts]), DAY
    )
    expected = {(text, text) for text in texts}
    assert {
        (row["transaction_id"], row["produit_id"]) for row in read_csv_rows(lake.root)
    } == expected
    assert (
        set(
            collect_values(
                lake.read(payments.SNAPSHOTS), "transaction_id", "product_id"
            )
        )
        == expected
    )


def test_empty_export_overwrites_partition_with_header_only(spark, lake, tmp_path):
    payments.export_all_days(
        lake, make_df(spark, PAYMENTS, [payment("a"), payment("b", txn_ts=at(days=1))])
    )
    payments.export_day(lake, make_df(spark, PAYMENTS, []), DAY)
    file_contents = [
        path.read_text()
        for path in data_files(tmp_path / "paiements" / DAY_PARTITION_PATH)
    ]
    assert file_contents == [SNAPSHOT_HEADER + "\n"]
    assert collect_values(lake.read(payments.SNAPSHOTS), "transaction_id") == ["b"]


def test_late_payments_rewrite_only_affected_partitions(spark, lake, tmp_path):
    on_time_rows = [payment("a"), payment("b", txn_ts=at(days=-1))]
    payments.export_all_days(lake, make_df(spark, PAYMENTS, on_time_rows))
    files_before = data_files(tmp_path / "paiements" / DAY_PARTITION_PATH)
    late_row = payment("c", txn_ts=at(days=-1), created_at=at())

    rewritten_days = payments.export_late_days(
        lake, make_df(spark, PAYMENTS, [*on_time_rows, late_row])
    )
    assert rewritten_days == [date(2024, 1, 14)]
    assert data_files(tmp_path / "paiements" / DAY_PARTITION_PATH) == files_before
    assert sorted(collect_values(lake.read(payments.SNAPSHOTS), "transaction_id")) == [
        "a",
        "b",
        "c",
    ]


def test_reconciliation_detects_drift_and_repair_rewrites_only_stale_partitions(
    spark, lake
):
    def make_payment(day_offset: int, id_prefix: str = "t", **overrides) -> dict:
        return payment(
            f"{id_prefix}{day_offset}", txn_ts=at(days=day_offset), **overrides
        )

    unchanged = [make_payment(0, text, status=text) for text in EDGE_CASE_STRINGS]
    exported = [
        *unchanged,
        make_payment(1),
        make_payment(2, client_id="x", product_id=None),
        make_payment(3),
        make_payment(5),
    ]
    stored = [
        *unchanged,
        make_payment(1, amount=1),
        make_payment(2, client_id=None, product_id="x"),
        make_payment(4),
    ]
    stored = make_df(
        spark, PAYMENTS, [*stored, make_payment(3), make_payment(3, "late")]
    )
    payments.export_all_days(lake, make_df(spark, PAYMENTS, exported))

    def reconcile() -> list[tuple]:
        reconciliation_df = payments.reconcile_days(lake, stored).orderBy("day")
        return collect_values(reconciliation_df, "n_stored", "n_exported", "is_current")

    expected_drift = [(1, 1, False), (1, 1, False), (2, 1, False), (1, 0, False)]
    assert reconcile() == [
        (len(unchanged), len(unchanged), True),
        *expected_drift,
        (0, 1, False),
    ]
    assert payments.repair_days(lake, stored) == [
        at(days=day_offset).date() for day_offset in (1, 2, 3, 4)
    ]
    assert [is_current for *_, is_current in reconcile()] == [True] * 5 + [False]
    assert payments.repair_days(lake, stored) == []


def test_anomaly_report_is_single_document_preserving_nulls_and_microseconds(
    spark, lake, tmp_path
):
    rows = [
        anomaly("old"),
        anomaly("new", severity=None, country=None, detected_at=at(microseconds=120)),
    ]
    anomalies.export_report(lake, make_df(spark, ANOMALIES, rows), DAY)
    report = read_multipart_json(tmp_path / "anomalies" / DAY_PARTITION_PATH)
    assert (report["date"], report["total_anomalies"]) == ("2024-01-15", 2)
    assert (report["par_type"], report["par_severite"]) == (
        {"MONTANT_SUSPECT": 2},
        {"MEDIUM": 1},
    )
    assert list(report["anomalies"][0].items()) == [
        ("transaction_id", "new"),
        ("type_anomalie", "MONTANT_SUSPECT"),
        ("description", "large"),
        ("montant", 600_000),
        ("methode_paiement", "WAVE"),
        ("pays", None),
        ("severite", None),
        ("timestamp_detection", "2024-01-15T12:00:00.000120"),
    ]

    anomalies.export_report(lake, make_df(spark, ANOMALIES, []), DAY)
    assert read_multipart_json(tmp_path) == {
        "date": "2024-01-15",
        "total_anomalies": 0,
        "par_type": {},
        "par_severite": {},
        "anomalies": [],
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("size", [1, 100_001])
def test_anomaly_report_is_single_sorted_document_at_any_size(
    spark, lake, tmp_path, size
):
    # A third of the rows are exact duplicates.
    ages = [max(n - size // 3, 0) for n in range(size)]
    rows = [anomaly(f"t{age}", detected_at=at(microseconds=-age)) for age in ages]
    anomalies.export_report(lake, make_df(spark, ANOMALIES, rows[::-1]), DAY)
    report = read_multipart_json(tmp_path)
    expected = [f"t{age}" for age in ages]
    assert report["total_anomalies"] == size and len(data_files(tmp_path)) > 1
    assert [detail["transaction_id"] for detail in report["anomalies"]] == expected
    assert (
        collect_values(anomalies.read_details(lake).orderBy("line"), "transaction_id")
        == expected
    )


def test_only_nightly_export_writes_empty_array_for_day_without_stats(
    spark, lake, tmp_path
):
    stats_df = make_df(spark, DAILY_STATS, [stats_row(DAY)])
    days = [DAY, date(2024, 4, 6)]
    stats.export_nightly_stats(lake, stats_df, days)
    stats.export_manual_stats(lake, stats_df, days)
    expected_row = {
        "date_stats": "2024-01-15",
        "total_transactions": 1,
        "montant_total_xof": 10,
        "montant_moyen_xof": 10,
        "nb_paiements_wave": None,
        "nb_paiements_orange": None,
        "nb_anomalies": 0,
        "taux_change_moyen": None,
        "created_at": "2024-01-15T02:00:00",
    }
    assert (
        documents(tmp_path / "batch" / DAY_PARTITION_PATH)
        == documents(tmp_path / "stats")
        == [[expected_row]]
    )
    assert documents(tmp_path / "batch/year=2024/month=04/day=06") == [[]]


@pytest.mark.usefixtures("as_if_large")
def test_priced_feed_export_preserves_line_order_and_stats_in_same_partition(
    spark, lake, tmp_path
):
    stats.export_nightly_stats(lake, make_df(spark, DAILY_STATS, []), [DAY])
    product_ids = [f"p{n * 37 % 100}" for n in range(100)]
    input_lines = lines(
        DAY, *(f"{product_id},Pot,,7500,,," for product_id in product_ids)
    )
    valid_df = feed.filter_valid_records(
        feed.parse_lines(make_df(spark, CATALOG_LINES, input_lines[::-1]))
    )
    for rate in (1, 0.00167):
        catalog.export_all_feeds(lake, pricing.with_usd_price(valid_df, rate))

    rows = read_csv_rows(tmp_path / catalog.PRICED_FEEDS.folder(DAY))
    assert ",".join(rows[0]) == feed.HEADER + ",prix_usd"
    assert [(row["produit_id"], row["prix_usd"]) for row in rows] == [
        (product_id, "12.52") for product_id in product_ids
    ]
    assert documents(tmp_path / stats.NIGHTLY_STATS.folder(DAY)) == [[]]
