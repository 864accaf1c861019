"""Tests for ML models, using held-out accuracy and NumPy reference implementations."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy
import pandas
import pytest

from paytide.functions.times import timestamp
from paytide.models import forecast, segments, sequences
from paytide.schemas import PAYMENT_REVIEWS, PAYMENTS
from paytide.sources.warehouse import read_table
from tests.builders import at, make_df, payment, phone
from tests.compare import (
    QUERIES,
    assert_same_rows,
    collect_by_key,
    query_duckdb,
    collect_rows,
    collect_values,
)


def compute_roc_auc(scores: dict[str, float], labels: dict[str, bool]) -> float:
    positive_scores, negative_scores = (
        numpy.array(
            [score for key, score in scores.items() if labels.get(key) is label]
        )
        for label in (True, False)
    )
    return (numpy.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("name", "column", "highest", "subjects"),
    [
        ("payment_outlier_scores", "score", 1, "transaction_id"),
        ("client_sequence_model", "probability", 1, "client_id"),
        ("client_segments", "segment", 4, "DISTINCT client_id"),
    ],
)
def test_models_return_in_range_predictions_for_all_edge_cases(
    request, spark, tables, name, column, highest, subjects
):
    data_dir = request.getfixturevalue(tables)
    predictions = collect_values(QUERIES[name](spark, data_dir), column)
    assert [{"n": len(predictions)}] == query_duckdb(
        data_dir, f"SELECT count({subjects}) AS n FROM payments"
    )
    assert all(0 <= prediction <= highest for prediction in predictions)


def test_segmentation_produces_compact_clusters_and_writes_centroids(
    spark, generated, tmp_path
):
    segments_df = segments.segment_clients(
        read_table(spark, generated, PAYMENTS), str(tmp_path)
    )
    feature_rows = query_duckdb(
        generated,
        """SELECT client_id, ln(1 + count(*)) AS log_count,
            ln(1 + greatest(avg(amount), 0)) AS log_mean_amount,
            avg(if(status = 'FAILED', 1, 0)) AS failed_share,
            avg(if(method = 'WAVE', 1, 0)) AS wave_share
        FROM payments WHERE client_id IS NOT NULL GROUP BY client_id""",
    )
    features = pandas.DataFrame(feature_rows).set_index("client_id")
    labels = pandas.Series(dict(collect_values(segments_df, "client_id", "segment")))[
        features.index
    ]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(labels).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(scaled_features)), labels].sum()
        <= 0.6 * (scaled_features**2).to_numpy().sum()
    )
    saved_centroids = pandas.read_parquet(tmp_path).set_index("segment").sort_index()
    assert list(saved_centroids.pop("n_clients")) == list(
        labels.value_counts().sort_index()
    )
    assert numpy.allclose(saved_centroids, features.groupby(labels).mean())


def test_sequence_anomalies_are_relative_to_client_history(spark, tmp_path):
    def make_history(client_id: str, amounts: list[int]) -> list[dict]:
        return [
            payment(
                f"{client_id}-{n}",
                client_id=client_id,
                amount=amount,
                txn_ts=at(days=n),
            )
            for n, amount in enumerate(amounts)
        ]

    small_amount, large_amount = 1_000, 900_000
    rows = [
        *make_history("steady", [small_amount] * 200 + [large_amount]),
        *make_history("swinging", [small_amount, large_amount] * 100),
        *make_history("new", [20_000]),
    ]
    scores_by_id = collect_by_key(
        sequences.score_sequences(make_df(spark, PAYMENTS, rows), str(tmp_path)),
        "transaction_id",
    )
    assert [txn_id for txn_id, row in scores_by_id.items() if row["is_departure"]] == [
        "steady-200"
    ]
    assert scores_by_id["swinging-51"]["probability"] > 0.9
    assert scores_by_id["new-0"]["previous_state"] == sequences.START_STATE


def test_transition_probability_uses_leave_one_out_counts(spark, awkward, tmp_path):
    transitions = collect_rows(
        sequences.score_sequences(read_table(spark, awkward, PAYMENTS), str(tmp_path))
    )
    last_state_by_client = {}
    for transition in sorted(
        transitions, key=lambda row: (row["txn_ts"], row["transaction_id"])
    ):
        assert transition["previous_state"] == last_state_by_client.get(
            transition["client_id"], sequences.START_STATE
        )
        last_state_by_client[transition["client_id"]] = transition["state"]

        estimate = 1 / 48
        for context_cols in (
            ["previous_state"],
            ["client_id"],
            ["client_id", "previous_state"],
        ):
            observed_states = [
                other["state"]
                for other in transitions
                if other is not transition
                and all(other[name] == transition[name] for name in context_cols)
            ]
            estimate = (observed_states.count(transition["state"]) + 10 * estimate) / (
                len(observed_states) + 10
            )
        assert transition["probability"] == pytest.approx(estimate)


@pytest.mark.parametrize("tables", ["generated", "awkward"])
def test_forecast_matches_least_squares_fit(request, spark, tables):
    payments_df = read_table(spark, request.getfixturevalue(tables), PAYMENTS)
    rows = [
        (txn_ts.date(), *rest)
        for txn_ts, *rest in collect_values(payments_df, "txn_ts", "method", "status")
    ]
    first_day = min(day for day, *_ in rows)
    last_day = max(day for day, *_ in rows)
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 15)]
    design_matrix = numpy.array(
        [[n, *(day.weekday() == w for w in range(7))] for n, day in enumerate(days)],
        float,
    )

    expected = []
    for method in ("WAVE", "ORANGE_MONEY"):
        counts = [rows.count((day, method, "SUCCESS")) for day in days[:-14]]
        predictions = (
            design_matrix[-14:] @ numpy.linalg.lstsq(design_matrix[:-14], counts)[0]
        )
        expected += [
            {"method": method, "day": day, "forecast": value}
            for day, value in zip(days[-14:], predictions, strict=True)
        ]
    assert_same_rows(
        collect_rows(forecast.forecast_daily_volume(payments_df)), expected
    )


@pytest.mark.parametrize(("span", "n_rows"), [(1, 0), (13, 0), (14, 28)])
def test_forecast_requires_two_weeks_of_history(spark, span, n_rows):
    rows = [
        payment("first", status="FAILED"),
        payment("last", txn_ts=at(days=span - 1)),
    ]
    assert (
        len(
            collect_rows(forecast.forecast_daily_volume(make_df(spark, PAYMENTS, rows)))
        )
        == n_rows
    )
