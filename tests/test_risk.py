"""Test fraud analytics on small payment datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import anomaly, at, payment, phone, write_tables
from tests.compare import QUERIES, collect_values

MICROS_PER_SECOND = 1_000_000


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on given tables and collects selected columns, sorted."""

    def run_query(query_name: str, columns: str, **tables) -> list:
        result_df = QUERIES[query_name](spark, write_tables(tmp_path, **tables))
        return sorted(collect_values(result_df, *columns.split()))

    return run_query


def review(transaction_id: str, is_fraud: bool | None, hour: int = 0) -> dict:
    return {
        "transaction_id": transaction_id,
        "is_fraud": is_fraud,
        "reviewed_at": at(hours=hour),
    }


def test_outlier_is_more_than_five_deviations_above_client_median(answer):
    # The median is 14, and the median of the absolute deviations (0 0 1 1 2 2 3 4 10 11) is 2.
    amounts = [10, 11, 12, 13, 14, 14, 15, 16, 24, 25]
    payments = [payment(f"t{n}", amount=amount) for n, amount in enumerate(amounts)]
    small_sample = [
        payment(f"u{n}", amount=amount, client_id="c2")
        for n, amount in enumerate(amounts)
    ]
    columns = "transaction_id median_amount median_deviation score"
    actual = answer(
        "client_amount_outliers", columns, payments=payments + small_sample[1:]
    )
    assert actual == [("t9", 14, 2, 5.5)]


def test_detects_double_charges_within_two_minute_window(answer):
    offset_seconds = {"a": 0, "b": 0, "c": 120, "d": 241}
    payments = [
        payment(txn_id, txn_ts=at(seconds=n)) for txn_id, n in offset_seconds.items()
    ]
    payments += [payment("dearer", amount=1001), payment("failed", status="FAILED")]
    actual = answer(
        "double_charges", "transaction_id previous_id gap_micros", payments=payments
    )
    assert actual == [("b", "a", 0), ("c", "b", 120 * MICROS_PER_SECOND)]


def test_failed_payment_is_recovered_by_next_success_within_30_minutes(answer):
    offset_minutes = {"f0": 0, "f1": -30, "f2": -31}
    payments = [
        payment(txn_id, status="FAILED", txn_ts=at(minutes=n))
        for txn_id, n in offset_minutes.items()
    ]
    payments += [payment("y"), payment("x"), payment("w", product_id="p2")]
    columns = "transaction_id recovery_id wait_micros"
    actual = answer("failed_payment_recovery", columns, payments=payments)
    assert actual == [
        ("f0", None, None),
        ("f1", "x", 1800 * MICROS_PER_SECOND),
        ("f2", None, None),
    ]


def test_risk_profile_does_not_double_count_payments_with_multiple_anomalies(answer):
    payments = [
        payment("a", amount=5),
        payment("b", status="FAILED", method="CASH", phone=phone(2), country=None),
        payment("nobody's", client_id=None),
    ]
    anomalies = [anomaly("a"), anomaly("a"), anomaly("b", resolved=None)]
    columns = (
        "n_payments n_phones n_countries main_method spent n_failed n_anomalies n_open"
    )
    actual = answer(
        "client_risk_profile", columns, payments=payments, anomalies=anomalies
    )
    assert actual == [(2, 2, 1, "CASH", 5, 1, 3, 2)]


def test_ring_links_clients_transitively_through_valid_phones(answer):
    client_phones = [("c", 1), ("b", 1), ("b", 2), ("a", 2)]
    payments = [
        payment(f"{client}{n}", client_id=client, phone=phone(n))
        for client, n in client_phones
    ]
    payments += [payment(client, client_id=client, phone="77") for client in "ad"]
    columns = "client_id ring_id ring_clients ring_phones ring_flagged"
    actual = answer(
        "shared_phone_rings", columns, payments=payments, anomalies=[anomaly("c1")] * 2
    )
    assert actual == [
        *((client, "a", 3, 2, 1) for client in "abc"),
        ("d", "d", 1, 0, 0),
    ]


def test_risk_propagates_through_shared_phone(answer):
    # The shared phone's score stays at 1/2, so client a scores 1/2 + 1/4 and client b scores 1/4.
    phone_by_client = {"a": phone(1), "b": phone(1), "c": None, "d": phone(2)}
    payments = [
        payment(client, client_id=client, phone=number)
        for client, number in phone_by_client.items()
    ]
    anomalies = [
        anomaly(client, severity="CRITICAL", resolved=client == "d") for client in "acd"
    ]
    actual = answer(
        "client_risk_spread", "client_id score", payments=payments, anomalies=anomalies
    )
    assert dict(actual) == pytest.approx({"a": 0.75, "b": 0.25, "c": 1, "d": 0})


REVIEWED_PAYMENT_TABLES = {
    "payments": [
        payment(txn_id, amount=thousands * 1000)
        for txn_id, thousands in {
            "tied": 600,
            "acquitted": 700,
            "unseen": 600,
            "small": 500,
        }.items()
    ],
    "payment_reviews": [
        *(review("tied", is_fraud) for is_fraud in (True, False)),
        *(
            review("acquitted", is_fraud, hour)
            for hour, is_fraud in enumerate([True, False, None])
        ),
        review("small", True),
        review("no payment", True),
    ],
}


def test_non_fraud_review_resolves_only_prior_open_anomalies(answer):
    anomalies = [
        anomaly("acquitted", amount=1, detected_at=at(hours=1)),
        anomaly("acquitted", amount=2, detected_at=None),
        anomaly("acquitted", amount=3, detected_at=at(hours=2)),
        anomaly("acquitted", amount=4, resolved=None),
        anomaly("tied", amount=5),
    ]
    columns = "amount resolved cleared_at"
    actual = answer(
        "anomaly_resolution_job",
        columns,
        anomalies=anomalies,
        **REVIEWED_PAYMENT_TABLES,
    )
    expected_resolved = [(1, True, at(hours=1)), (2, True, at(hours=1))]
    assert actual == [
        *expected_resolved,
        (3, False, None),
        (4, None, None),
        (5, False, None),
    ]


def test_weekly_cohort_retention(answer):
    client_days = [("a", 0), ("a", 6), ("b", 1), ("a", 7), ("c", 7)]
    payments = [
        payment(f"{client}{n}", client_id=client, txn_ts=at(days=n))
        for client, n in client_days
    ]
    payments.append(
        payment("failed", client_id="b", txn_ts=at(days=8), status="FAILED")
    )
    first_week = date(2024, 1, 15)
    second_week = date(2024, 1, 22)
    actual = answer(
        "client_retention", "cohort week n_clients spent retention", payments=payments
    )
    assert actual == [
        (first_week, first_week, 2, 3000, 1),
        (first_week, second_week, 1, 1000, 0.5),
        (second_week, second_week, 1, 1000, 1),
    ]
