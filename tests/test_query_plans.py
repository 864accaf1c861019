"""Test physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from paytide.catalog.feed import parse_lines
from paytide.ingest.decode import decode_payments, decode_rates, valid_payments
from paytide.reports.views import register_views
from paytide.runtime import materialize, session_settings
from paytide.schemas import CATALOG_LINES, PAYMENT_MESSAGES, RATE_MESSAGES
from paytide.sources.warehouse import Warehouse, read_table
from tests.compare import QUERIES, get_physical_plan

# The JVM does not JIT-compile methods above this size, so they run about ten times slower.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def plan_of(spark, generated):
    return lambda query_name: get_physical_plan(QUERIES[query_name](spark, generated))


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("step", [valid_payments])
def test_messages_are_parsed_once_without_shuffle(spark, generated, step):
    plan = get_physical_plan(
        step(decode_payments(read_table(spark, generated, PAYMENT_MESSAGES)))
    )
    assert plan.count("from_json(") == 1
    assert count_plan_nodes(plan, "Exchange") == 0


@pytest.mark.parametrize(
    ("parse", "table"),
    [
        (decode_payments, PAYMENT_MESSAGES),
        (decode_rates, RATE_MESSAGES),
        (parse_lines, CATALOG_LINES),
    ],
)
def test_parser_codegen_stays_below_jit_limit(spark, generated, parse, table):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rejected_df = parse(read_table(spark, generated, table)).filter(
            "reason IS NOT NULL"
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(rejected_df, "codegen")
        )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_day_kpis_pushes_down_date_filters_and_prunes_columns(plan_of):
    plan = plan_of("day_kpis")
    assert (
        "GreaterThanOrEqual(txn_ts,2024-01-15T00:00), LessThan(txn_ts,2024-01-16T00:00)"
        in plan
    )
    assert (
        "ReadSchema: struct<amount:decimal(15,2),txn_ts:timestamp_ntz,status:string>"
        in plan
    )
    assert "ReadSchema: struct<detected_at:timestamp_ntz>" in plan


def test_active_anomalies_filters_are_pushed_down(spark, generated, tmp_path):
    predicate = "severity = 'CRITICAL' AND detected_at >= TIMESTAMP_NTZ '2024-01-15'"
    report_df = QUERIES["active_anomalies"](spark, generated)
    register_views(Warehouse(spark, str(tmp_path), generated))
    for df in (report_df, spark.table("active_anomalies")):
        pushed_filters = " ".join(
            re.findall("PushedFilters: .*", get_physical_plan(df.filter(predicate)))
        )
        assert (
            "EqualTo(severity,CRITICAL)" in pushed_filters
            and "GreaterThanOrEqual(detected_at" in pushed_filters
        )


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert (
        count_plan_nodes(plan_of("top_products_by_category"), "WindowGroupLimit") == 2
    )
