"""Streaming results are independent of micro-batch boundaries, restarts and retries."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from paytide.plans.history_load import load_history
from paytide.schemas import (
    PAYMENT_IMPORTS,
    PAYMENT_REVIEWS,
    PAYMENTS,
    RATE_IMPORTS,
)
from paytide.sources.folders import AppendOnlyFolder, KeyedFolder
from paytide.streaming import conversion, monitors, replay, sessions, totals
from paytide.trial import REPLAY_START
from tests.builders import (
    ARRIVAL_TIME,
    at,
    make_df,
    log,
    payment,
    payment_json,
    phone,
    rate_json,
)
from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_values,
)
from tests.site import StreamingTestEnvironment

MONITORS = {
    "stream_anomaly_rate_alerts": (
        monitors.start_anomaly_rates,
        ["payments"],
        monitors.ANOMALY_RATES,
    ),
    "stream_latency_alerts": (
        monitors.start_latencies,
        ["payments"],
        monitors.LATENCIES,
    ),
    "stream_latest_rates": (
        monitors.start_current_rates,
        ["rates"],
        monitors.CURRENT_RATES,
    ),
    "stream_counters": (
        monitors.start_counters,
        ["payments", "rates"],
        monitors.COUNTERS,
    ),
    "stream_daily_by_method": (
        totals.start_daily_totals,
        ["payments"],
        totals.DAILY_TOTALS,
    ),
    "stream_client_bursts": (totals.start_burst_detection, ["payments"], totals.BURSTS),
    "stream_client_sessions": (
        sessions.start_sessions,
        ["payments"],
        sessions.SESSIONS,
    ),
    "stream_usd_conversion": (
        conversion.start_usd_conversion,
        ["payments", "rates"],
        conversion.CONVERSIONS,
    ),
}


@pytest.fixture
def site(spark, tmp_path, awkward) -> StreamingTestEnvironment:
    return StreamingTestEnvironment(spark, tmp_path, awkward)


@pytest.fixture(scope="module")
def monitored(spark, tmp_path_factory) -> dict[str, Future]:
    """Run the monitors concurrently, as in one application, and return futures of their rows."""

    def run_monitor(
        env: StreamingTestEnvironment, start_query, topics, table
    ) -> list[dict]:
        env.consume_with_stops(
            lambda consumer: start_query(
                consumer, *(getattr(env, topic) for topic in topics)
            )
        )
        if table is sessions.SESSIONS:
            return collect_rows(sessions.read_sessions(env.consumer))
        return collect_rows(env.consumer.keyed_table(table).read())

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                run_monitor,
                StreamingTestEnvironment(spark, tmp_path_factory.mktemp(name)),
                *job,
            )
            for name, job in MONITORS.items()
        }


@contextmanager
def interrupted_before_adding(monkeypatch):
    """Simulate a job failure after a batch is staged but before it is committed to its table."""

    def fail_move(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr("paytide.sources.files.move", fail_move)
        yield


def load_ids_individually(
    spark, site: StreamingTestEnvironment, delivery_id: str, *payment_ids: str | None
) -> None:
    """Load one payment per ID into the warehouse, each with a distinct load ID."""
    rows = [
        payment(payment_id, load_id=load_id, amount=5.0)
        for load_id, payment_id in enumerate(payment_ids)
    ]
    import_dfs = make_df(spark, PAYMENT_IMPORTS, rows), make_df(spark, RATE_IMPORTS, [])
    load_history(site.warehouse, *import_dfs, delivery_id, ARRIVAL_TIME)


def test_replay_handles_restarts_and_retries_without_writing_to_warehouse(
    site, awkward
):
    stored_payments_df = site.warehouse.read(PAYMENTS)
    site.consume_with_stops(
        lambda consumer: replay.start_replay(consumer, site.payments),
        replace(site.consumer, start=REPLAY_START),
    )
    audit_df = replay.audit_replay(site.consumer, stored_payments_df)
    assert_same_rows(
        collect_rows(audit_df), run_reference_sql(awkward, "payment_stream_replay")
    )
    assert not Path(site.warehouse.root).exists()


@pytest.fixture
def days_read(monkeypatch) -> set[str]:
    """Record the day partitions that streaming queries read from their own tables."""
    days = set()
    for folder_cls in (AppendOnlyFolder, KeyedFolder):

        def spy_read(folder, *args, original_read=folder_cls.read):
            df = original_read(folder, *args)
            days.update(
                path.split("/")[-2].removeprefix("day=") for path in df.inputFiles()
            )
            return df

        monkeypatch.setattr(folder_cls, "read", spy_read)
    return days


@pytest.mark.parametrize(
    "name", ["stream_client_bursts", "stream_client_sessions", "stream_usd_conversion"]
)
def test_stream_reads_only_day_partition_of_late_payment(site, days_read, name):
    start_query, topics, _ = MONITORS[name]
    for batch_index, weeks_ago in enumerate([(12, 6, 0), (12,)]):
        payloads = (payment_json(f"{batch_index}-{n}", at(weeks=-n)) for n in weeks_ago)
        site.deliver(site.payments, log(*payloads, first_offset=10 * batch_index))
        start_query(
            site.consumer, *(getattr(site, topic) for topic in topics)
        ).awaitTermination()
    assert days_read == {str(at(weeks=-12).date())}


def test_session_spans_midnight(site):
    event_times = [at(hours=12, minutes=minutes) for minutes in (-20, 10, 41)]
    site.deliver(site.payments, log(*(payment_json(str(ts), ts) for ts in event_times)))
    sessions.start_sessions(site.consumer, site.payments).awaitTermination()
    actual = collect_values(
        sessions.read_sessions(site.consumer), "first_txn_ts", "n_payments"
    )
    assert sorted(actual) == [(event_times[0], 2), (event_times[2], 1)]


def test_daily_mean_amount_is_not_rounded(site):
    payloads = [
        payment_json(f"t{n}", montant=amount) for n, amount in enumerate([0, 0, 1])
    ]
    site.deliver(site.payments, log(*payloads))
    totals.start_daily_totals(site.consumer, site.payments).awaitTermination()
    means = collect_values(
        site.consumer.keyed_table(totals.DAILY_TOTALS).read(), "mean_amount"
    )
    assert means == [pytest.approx(1 / 3, rel=1e-12)]
