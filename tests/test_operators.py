"""Test skew-safe operators against brute-force results, with a third of the rows on one key."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from paytide.operators import skew
from paytide.operators.asof import join_as_of
from paytide.operators.components import connected_components
from paytide.operators.joins import join_lookup, join_skewed, filter_by_keys
from paytide.operators.quantiles import (
    compute_exact_medians,
    percentile_position,
    get_values_at_positions,
)
from paytide.operators.rows import fill_missing_days, deduplicate_by_key, upsert
from paytide.operators.sequences import (
    RunningAggregate,
    Timeline,
    with_previous_row,
    with_row_numbers,
)
from paytide.operators.sizes import (
    BROADCAST_BYTES_SETTING,
    BROADCAST_ROWS_SETTING,
    fits_broadcast,
)
from paytide.operators.skew import HOT_KEY_SETTING, HotKeys
from paytide.runtime import session_settings
from paytide.schemas import FX_RATES, PAYMENTS, Table
from tests.builders import at, make_df, payment, quote
from tests.compare import collect_by_key, get_physical_plan, collect_values

EVENTS = Table.of("events", id="bigint", who="string", at="bigint", value="bigint")
NAMES = Table.of("names", who="string", name="string")
EDGES = Table.of("edges", source="string", target="string")


@pytest.fixture(scope="module")
def events() -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "id": event_id,
            "who": rng.choice(
                ["hot", "hot", None, *(f"k{rng.randrange(60)}" for _ in range(3))]
            ),
            "at": rng.choice([7, rng.randrange(-20, 20)]),
            "value": rng.choice(
                [None, 4, 2 * rng.randrange(-50, 50), 2 * rng.randrange(10**15)]
            ),
        }
        for event_id in range(300)
    ]


@pytest.fixture(
    params=["no heavy keys", "some heavy keys", "more heavy keys than can be listed"]
)
def weights(request, monkeypatch):
    if request.param != "no heavy keys":
        request.getfixturevalue("as_if_large")
    if request.param.startswith("more"):
        monkeypatch.setattr(skew, "_MAX_LISTED_KEYS", 1)
        monkeypatch.setattr(skew, "_UNLISTED_ALLOWANCE", 1)


@pytest.mark.usefixtures("weights")
def test_running_aggregates(spark, events):
    value = F.col("value")
    aggregates = {
        "now": RunningAggregate(F.sum, value),
        "old": RunningAggregate(F.sum, value, 5),
        "top": RunningAggregate(F.max, value, 1),
    }
    timeline = Timeline(["who"], F.col("at"), "id")
    result = collect_by_key(
        timeline.accumulate(make_df(spark, EVENTS, events), aggregates), "id"
    )

    def compute_expected(row, agg_func, lag):
        window_rows = [
            e for e in events if e["who"] == row["who"] and e["at"] <= row["at"] - lag
        ]
        values = [e["value"] for e in window_rows if e["value"] is not None]
        return agg_func(values) if values else None

    assert result == {
        row["id"]: row
        | {
            "now": compute_expected(row, sum, 0),
            "old": compute_expected(row, sum, 5),
            "top": compute_expected(row, max, 1),
        }
        for row in events
    }


@pytest.mark.usefixtures("weights")
def test_with_previous_row(spark, events):
    result_df = with_previous_row(
        make_df(spark, EVENTS, events), ["who"], ["at", "id"], ["value"]
    )
    expected, previous_by_key = {}, {}
    for row in sorted(events, key=lambda row: (row["at"], row["id"])):
        expected[row["id"]] = row | {"previous": previous_by_key.get(row["who"])}
        previous_by_key[row["who"]] = {
            name: row[name] for name in ("at", "id", "value")
        }
    assert collect_by_key(result_df, "id") == expected


@pytest.mark.usefixtures("weights")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, events, how):
    events_df = make_df(spark, EVENTS, events)
    names_df = make_df(
        spark, NAMES, [{"who": key, "name": "x"} for key in ("hot", "k1", "k2", None)]
    )
    assert collect_by_key(
        join_lookup(events_df, names_df, ["who"], how), "id"
    ) == collect_by_key(events_df.join(names_df, "who", how), "id")


@pytest.mark.usefixtures("weights")
def test_with_totals_aggregates_all_rows_per_key(spark, events):
    keyed_events = [row for row in events if row["who"]]
    df = make_df(spark, EVENTS, keyed_events)
    result_df = HotKeys.of(df, ["who"]).with_totals(df, value=F.count("*"))
    key_counts = Counter(row["who"] for row in keyed_events)
    assert collect_by_key(result_df, "id") == {
        row["id"]: row | {"value": key_counts[row["who"]]} for row in keyed_events
    }


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_partitions_when_all_times_tie(spark):
    df = spark.range(4_000).withColumns({"who": F.lit("hot"), "at": F.lit(1)})
    result_df = with_previous_row(df, ["who"], ["at", "id"])
    counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous").alias("n")
    )
    partition_counts = collect_values(counts_df, "n")
    assert sum(partition_counts) == 3_999 and len(partition_counts) > 1


def test_key_is_hot_only_if_it_causes_partition_skew(spark):
    row_id = F.col("id")
    df = spark.range(900_000).select(F.when(row_id % 3 > 0, row_id % 20).alias("who"))
    hot_keys = HotKeys.of(df, ["who"])
    assert collect_values(df.filter(hot_keys.matches).distinct(), "who") == [None]


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (5_000, False)])
def test_hot_key_is_salted_when_lookup_row_is_too_wide_to_broadcast(
    spark, width, is_broadcast
):
    df = spark.range(60).select(F.greatest("id", F.lit(50)).alias("id"))
    lookup_df = spark.range(55).withColumn("note", F.repeat(F.lit("x"), width))
    settings = {
        HOT_KEY_SETTING: "3",
        BROADCAST_BYTES_SETTING: "4000",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with session_settings(spark, settings):
        joined_df = join_skewed(df, lookup_df, ["id"])
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert Counter(collect_values(joined_df, "note")) == {"x" * width: 55, None: 5}


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df = spark.range(100)
    lookup_df = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        join_lookup(df, lookup_df, ["id"], table_rows=10)
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, lookup_df, ["id"], table_rows=10**9)
    )


@pytest.mark.parametrize("value", ["repeat('x', 500)", "array(repeat('x', 500))"])
def test_fits_broadcast_rejects_wide_rows_over_byte_limit(spark, value):
    df = spark.range(10).withColumn("value", F.expr(value))
    assert fits_broadcast(df, max_rows=10)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "4000"}):
        assert fits_broadcast(df.select("id"))
        assert not fits_broadcast(df, max_rows=10)


@pytest.mark.parametrize("limit", [2_000, 10])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(spark, limit):
    def make_ids_df(step: int):
        return spark.range(0, 100_000, step).select(F.col("id").cast("string"))

    settings = {
        BROADCAST_ROWS_SETTING: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with session_settings(spark, settings):
        matched_df = filter_by_keys(make_ids_df(1), make_ids_df(50), ["id"])
        assert sorted(collect_values(matched_df, "id")) == sorted(
            collect_values(make_ids_df(50), "id")
        )
        assert ("Broadcast" in get_physical_plan(matched_df)) == (limit == 2_000)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_partitions(spark, events):
    numbered_df = with_row_numbers(make_df(spark, EVENTS, events), [F.desc("at"), "id"])
    sorted_ids = [
        row["id"] for row in sorted(events, key=lambda row: (-row["at"], row["id"]))
    ]
    assert sorted(collect_values(numbered_df, "row_no", "id")) == list(
        enumerate(sorted_ids, 1)
    )


def test_order_statistics_are_exact(spark, events):
    values_by_key = defaultdict(list)
    for row in events:
        if row["who"] and row["value"] is not None:
            values_by_key[row["who"]].append(row["value"])
    df = make_df(spark, EVENTS, events).dropna(subset=["who"])

    medians_df = compute_exact_medians(df, ["who"], F.col("value"))
    assert dict(collect_values(medians_df, "who", "median")) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }
    p90_df = get_values_at_positions(
        df, ["who"], F.col("value"), {"p90": percentile_position(90)}
    )
    assert dict(collect_values(p90_df, "who", "p90")) == {
        key: sorted(values)[(9 * len(values) - 1) // 10]
        for key, values in values_by_key.items()
    }


@pytest.mark.usefixtures("weights")
def test_as_of_join(spark):
    rng = random.Random(2)
    payment_times = [
        at(minutes=rng.choice([5, rng.randrange(-30, 300)])) for _ in range(150)
    ]
    quotes = [
        (at(minutes=rng.choice([5, 6, rng.randrange(200)])), rng.randrange(5))
        for _ in range(30)
    ]
    payments_df = make_df(
        spark,
        PAYMENTS,
        [payment(str(n), txn_ts=ts) for n, ts in enumerate(payment_times)],
    )
    rates_df = make_df(spark, FX_RATES, [quote(rate, ts) for ts, rate in quotes])
    joined_df = join_as_of(
        payments_df,
        "txn_ts",
        "transaction_id",
        rates_df.select("collected_at", "rate"),
        "collected_at",
    )

    rows = collect_by_key(joined_df, "transaction_id")
    assert len(rows) == len(payment_times)
    for row in rows.values():
        expected = max(
            (pair for pair in quotes if pair[0] <= row["txn_ts"]), default=None
        )
        assert (row["as_of"] and tuple(row["as_of"].values())) == expected


def test_connected_components_of_long_chain_star_and_cycle(spark):
    shapes = {
        "chain": [(n, n + 1) for n in range(150)],
        "star": [(0, n) for n in range(1, 80)] * 2,
        "cycle": [(n, (n + 1) % 9) for n in range(9)],
        "pair": [(1, 0)],
    }
    edges = [
        {"source": f"{shape}-{source}", "target": f"{shape}-{target}"}
        for shape, pairs in shapes.items()
        for source, target in pairs
    ]
    labels = collect_by_key(connected_components(make_df(spark, EDGES, edges)), "node")
    assert set(labels) == {node for edge in edges for node in edge.values()}
    shape_components = {
        (node.split("-")[0], row["component"]) for node, row in labels.items()
    }
    assert len(shape_components) == len(shapes)
    assert all(component.startswith(shape) for shape, component in shape_components)


def test_upsert_overwrites_with_nulls_preserves_keep_columns_and_is_idempotent(spark):
    existing_df = make_df(
        spark, EVENTS, [{"id": 1, "who": "old", "value": 1}, {"id": 2, "at": 2}]
    )
    updates_df = make_df(
        spark, EVENTS, [{"id": 1, "at": 9, "value": 5}, {"id": 3, "at": 3}]
    )
    merged_df = upsert(existing_df, updates_df, ["id"], keep=["at"])
    expected = {(1, None, None, 5), (2, None, 2, None), (3, None, 3, None)}
    assert set(collect_values(merged_df, *EVENTS.columns)) == expected
    assert collect_by_key(
        upsert(merged_df, updates_df, ["id"], keep=["at"]), "id"
    ) == collect_by_key(merged_df, "id")


def test_deduplicate_keeps_first_row_per_key(spark, events):
    latest_first = sorted(events, key=lambda row: (row["at"], row["id"]), reverse=True)
    deduplicated_df = deduplicate_by_key(
        make_df(spark, EVENTS, events), ["who"], ["at", "id"]
    )
    assert collect_by_key(deduplicated_df, "who") == {
        row["who"]: row for row in latest_first
    }


def test_fill_missing_days_across_dst_transitions(spark):
    start_date = date(2024, 3, 8)
    end_date = date(2024, 11, 5)
    daily_df = make_df(
        spark,
        Table.of("daily", day="date", n="int"),
        [{"day": start_date, "n": 1}, {"day": end_date, "n": 2}],
    )
    gap_rows = [
        (date.fromordinal(day), None)
        for day in range(start_date.toordinal() + 1, end_date.toordinal())
    ]
    assert sorted(collect_values(fill_missing_days(daily_df), "day", "n")) == [
        (start_date, 1),
        *gap_rows,
        (end_date, 2),
    ]
