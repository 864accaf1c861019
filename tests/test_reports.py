"""Test reports with no exact SQL equivalent, plus hand-computed cases for some that have one."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytide.functions.times import timestamp
from paytide.reports import distributions, outages, payments, rates, stats, views
from paytide.risk.settlement import compute_supplier_settlement
from paytide.schemas import ANOMALIES, FX_RATES, MONEY, PAYMENTS, PRODUCTS
from paytide.sources.warehouse import Warehouse, read_table
from tests.builders import DAY, NOON, anomaly, at, make_df, payment, product, quote
from tests.compare import (
    QUERIES,
    assert_same_rows,
    collect_by_key,
    run_reference_sql,
    collect_rows,
    collect_values,
)


@pytest.fixture(params=["generated", "awkward", "empty", "many"])
def any_payments(request, spark):
    if request.param != "many":
        return read_table(spark, request.getfixturevalue(request.param), PAYMENTS)
    # Generate enough distinct values to switch the sketches from exact to estimation mode.
    row_id = F.col("id")
    return spark.range(120_000, numPartitions=6).select(
        (timestamp(NOON) + F.make_dt_interval((row_id % 9).cast("int"))).alias(
            "txn_ts"
        ),
        F.pmod(F.hash(row_id), F.lit(70_000)).cast("string").alias("client_id"),
        F.when(row_id % 3 == 0, 500)
        .otherwise(F.hash(row_id) / 100)
        .cast(MONEY)
        .alias("amount"),
        F.lit("SN").alias("country"),
        F.lit("WAVE").alias("method"),
    )


def test_active_client_estimates_are_within_five_percent(any_payments):
    clients_by_day = defaultdict(list)
    for txn_ts, client_id in collect_values(any_payments, "txn_ts", "client_id"):
        clients_by_day[txn_ts.date()].append(client_id)
    estimates = collect_by_key(
        distributions.estimate_active_clients(any_payments), "day"
    )

    assert set(estimates) == set(clients_by_day)
    for day, row in estimates.items():
        assert row["n_payments"] == len(clients_by_day[day])
        for window_days in (1, 7):
            window_clients = [
                ids
                for txn_day, ids in clients_by_day.items()
                if 0 <= (day - txn_day).days < window_days
            ]
            exact_count = len(set().union(*window_clients) - {None})
            assert row[f"clients_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05
            )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(any_payments):
    amounts_by_group = defaultdict(list)
    for country, method, amount in collect_values(
        any_payments, "country", "method", "amount"
    ):
        amounts_by_group[country, method].append(amount)
    estimates = collect_rows(distributions.estimate_amount_quantiles(any_payments))

    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row["country"], row["method"]]
        assert row["n_payments"] == len(amounts)
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in amounts
            exclusive_rank = sum(amount < estimate for amount in amounts) / len(amounts)
            assert exclusive_rank <= percentile / 100 + 0.002
            inclusive_rank = sum(amount <= estimate for amount in amounts) / len(
                amounts
            )
            assert inclusive_rank >= percentile / 100 - 0.002


def test_payment_and_its_anomaly_can_be_counted_on_different_days(spark):
    paid_at = at(hours=11, minutes=59)
    detected_at = at(hours=12, minutes=1)
    stats_df = stats.daily_stats(
        make_df(spark, PAYMENTS, [payment("t", txn_ts=paid_at, status="FAILED")]),
        make_df(spark, ANOMALIES, [anomaly("t", detected_at=detected_at)]),
        make_df(spark, FX_RATES, []),
        [DAY, detected_at.date()],
    )
    assert sorted(collect_values(stats_df, *stats_df.columns)) == [
        (DAY, 1, 1000, 1000, 1, 0, 0, None),
        (detected_at.date(), 0, 0, 0, None, None, 1, None),
    ]


def test_method_shares_round_half_to_even(spark):
    rows = [
        payment(str(n), method=method) for n, method in enumerate("A" * 12 + "BBBC")
    ]
    shares = collect_values(
        payments.method_breakdown(make_df(spark, PAYMENTS, rows)), "share_pct"
    )
    assert shares == [Decimal("75.0"), Decimal("18.8"), Decimal("6.2")]


def test_outage_spans_midnight_and_ends_at_low_volume_or_healthy_hour(spark):
    outcomes_by_hour = {11: "FFFSS", 12: "FFFFF", 13: "FFFF", 14: "FFFFS", 15: "FFFSSS"}
    statuses = {"F": "FAILED", "S": "SUCCESS"}
    rows = [
        payment(
            f"{hour}-{n}", txn_ts=at(hours=hour, minutes=n), status=statuses[outcome]
        )
        for hour, outcomes in outcomes_by_hour.items()
        for n, outcome in enumerate(outcomes)
    ]
    outages_df = outages.detect_method_outages(make_df(spark, PAYMENTS, rows))
    assert sorted(collect_values(outages_df, *outages_df.columns)) == [
        ("WAVE", at(hours=11), at(hours=13), 10, 8, 8_000),
        ("WAVE", at(hours=14), at(hours=15), 5, 4, 4_000),
    ]


def test_quote_is_suspect_only_outside_tolerance_for_its_currency_pair(spark):
    rows = [
        *map(quote, [0, 8, 10, 10, 10, 12, "12.000001", 100]),
        quote(100, quote="EUR"),
    ]
    suspect_df = rates.find_suspect_quotes(make_df(spark, FX_RATES, rows))
    assert sorted(collect_values(suspect_df, "rate")) == [0, Decimal("12.000001"), 100]


def test_settlement_counts_each_sale_once(spark):
    txn_ids = ["first", "repeated", "flagged", "cleared"]
    timestamps = [at(minutes=minutes) for minutes in (0, 1, 10, 20)]
    sales = [
        payment(txn_id, txn_ts=ts)
        for txn_id, ts in zip(txn_ids, timestamps, strict=True)
    ]
    anomalies = [
        *map(anomaly, ["repeated", "flagged", "flagged"]),
        anomaly("cleared", resolved=True),
    ]
    settlement_df = compute_supplier_settlement(
        make_df(spark, PAYMENTS, sales),
        make_df(spark, ANOMALIES, anomalies),
        make_df(spark, PRODUCTS, [product("p1")]),
    )
    assert collect_values(settlement_df, *settlement_df.columns) == [
        (DAY, "Depot", 4, 1_000, 1_000, 2_000)
    ]


def test_reports_are_registered_as_views_and_preserve_sort_order(spark, awkward):
    for name in (views.ACTIVE_ANOMALIES, views.DAILY_BY_METHOD):
        assert QUERIES[name](spark, awkward).count() == spark.table(name).count() > 0
    first_ts, *timestamps = collect_values(
        spark.table(views.ACTIVE_ANOMALIES), "detected_at"
    )
    assert first_ts is None and timestamps == sorted(timestamps, reverse=True)


def test_external_views_support_operational_database_sql(spark, awkward, tmp_path):
    assert (
        len(
            views.register_views(
                Warehouse(spark, str(tmp_path), awkward), external=True
            )
        )
        == 7
    )
    table_totals_df = spark.sql(
        "SELECT COUNT(*), SUM(montant) FROM paiements WHERE statut = 'SUCCESS'"
    )
    view_totals_df = spark.sql(
        "SELECT SUM(nb_transactions), SUM(montant_total) FROM v_transactions_jour"
    )
    assert table_totals_df.first() == view_totals_df.first()
    anomalies_df = spark.sql(
        "SELECT type_anomalie, numero_telephone FROM v_anomalies_actives"
    )
    assert anomalies_df.count() == len(run_reference_sql(awkward, "active_anomalies"))


def test_views_match_reference_sql_and_reflect_late_rows_immediately(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    views.register_views(warehouse)
    for name in (views.DAILY_BY_METHOD, views.ACTIVE_ANOMALIES):
        assert_same_rows(
            collect_rows(spark.table(name)), run_reference_sql(awkward, name)
        )
    warehouse.append(
        PAYMENTS, make_df(spark, PAYMENTS, [payment("orphan", method="NEW")]), "late"
    )
    assert spark.table(views.DAILY_BY_METHOD).filter("method = 'NEW'").count() == 1
    orphans_df = spark.table(views.ACTIVE_ANOMALIES).filter("transaction_id = 'orphan'")
    assert set(collect_values(orphans_df, "phone")) == {payment("orphan")["phone"]}
