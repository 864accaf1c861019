"""Test every query that has reference SQL against DuckDB's result on the same tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import (
    QUERIES,
    QUERIES_WITH_REFERENCE_SQL,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)

ORDERED_QUERIES = {
    "active_anomalies_preview",
    "anomaly_breakdown",
    "category_summary",
    "daily_by_method",
    "daily_mean_rate",
    "daily_trend",
    "last_daily_rates",
    "last_ingested",
    "method_breakdown",
    "priced_products_preview",
    "recent_anomalies",
    "recent_payments",
    "recent_rates",
    "stats_history",
}

# With no catalog lines, the daily batch job has no input file. That error is tested separately.
CASES = [
    (tables, name)
    for tables in ("generated", "awkward", "crowded", "empty")
    for name in QUERIES_WITH_REFERENCE_SQL
    if (tables, name) != ("empty", "daily_batch_job")
]


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Return a future per selected case. Cases run concurrently because small jobs mostly wait."""

    def run_query(data_dir: str, name: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, data_dir))

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (tables, name): pool.submit(
                run_query, request.getfixturevalue(tables), name
            )
            for tables, name in selected_cases
        }


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_sql(request, results, tables, name):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    assert_same_rows(
        results[tables, name].result(), expected, ordered=name in ORDERED_QUERIES
    )
