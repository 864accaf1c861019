"""Tests for the CLI, run in-process with the shared test SparkSession."""

from __future__ import annotations

import shlex

import pytest

from paytide.catalog.feed import HEADER
from paytide.cli import build_parser, main
from paytide.cli.options import Invocation
from paytide.exports.lake import Lake
from paytide.exports.payments import SNAPSHOTS
from paytide.schemas import FX_RATES, PAYMENTS, PRODUCTS
from paytide.sources.topics import FolderTopic, KafkaTopic
from paytide.sources.warehouse import Warehouse, read_table
from tests.builders import DAY, NOON, log, payment, payment_json, write_tables
from tests.compare import (
    QUERIES,
    assert_same_rows,
    data_files,
    run_reference_sql,
    collect_rows,
    collect_values,
)

PAYMENT_LOG_OPTION = "--payments {data}/payment_messages.parquet"
RATE_LOG_OPTION = "--rates {data}/rate_messages.parquet"

# Maps each streaming table to its equivalent query and source topic options.
MONITOR_CASES = {
    "anomaly_rates": ("stream_anomaly_rate_alerts", [PAYMENT_LOG_OPTION]),
    "bursts": ("stream_client_bursts", [PAYMENT_LOG_OPTION]),
    "conversions": ("stream_usd_conversion", [PAYMENT_LOG_OPTION, RATE_LOG_OPTION]),
    "counters": ("stream_counters", [PAYMENT_LOG_OPTION, RATE_LOG_OPTION]),
    "current_rates": ("stream_latest_rates", [RATE_LOG_OPTION]),
    "daily_totals": ("stream_daily_by_method", [PAYMENT_LOG_OPTION]),
    "latencies": ("stream_latency_alerts", [PAYMENT_LOG_OPTION]),
    "sessions": ("stream_client_sessions", [PAYMENT_LOG_OPTION]),
}


def run(command: str) -> None:
    main(shlex.split(command))


def create_test_warehouse(warehouse_dir, seed_dir=None) -> str:
    """Create a warehouse and return its ``--warehouse`` CLI option."""
    run(
        f"create-warehouse --warehouse {warehouse_dir}"
        + (f" --seed {seed_dir}" if seed_dir else "")
    )
    return f"--warehouse {warehouse_dir}"


@pytest.fixture
def saved(spark, tmp_path_factory):
    """Return a function that runs a command with ``--save`` and reads back the output rows."""

    def run_and_read(command: str) -> list[dict]:
        output_dir = tmp_path_factory.mktemp("saved") / "result"
        run(f"{command} --save {output_dir}")
        return collect_rows(spark.read.parquet(str(output_dir)))

    return run_and_read


def test_lists_every_query_with_description(capsys):
    run("list")
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert set(QUERIES) <= {entry[0] for entry in entries if len(entry) == 2}


def test_query_result_can_be_saved(awkward, saved):
    counts = saved(f"query table_counts --data {awkward}")
    assert_same_rows(counts, run_reference_sql(awkward, "table_counts"))
    with pytest.raises(SystemExit, match="Unknown name"):
        run(f"query nonsense --data {awkward}")


def test_marketplace_pipeline_end_to_end(spark, awkward, tmp_path, capsys):
    source_opt = create_test_warehouse(tmp_path / "origin", awkward)
    target_opt = create_test_warehouse(tmp_path / "target")
    lake_opt = f"--lake {tmp_path}/lake"
    payments_opt = f"--payments {tmp_path}/payments"
    rates_opt = f"--rates {tmp_path}/rates"
    (tmp_path / "catalogue.csv").write_text(
        f"{HEADER}\np,Pot,Kitchen,7500,1,Depot,2024-01-01\n"
    )

    run(f"publish-payments {source_opt} {payments_opt}")
    run(f"publish-rates {source_opt} {rates_opt}")
    alerts_opt = f"--alerts {tmp_path}/alerts"
    progress_opt = f"--progress {tmp_path}/progress"
    run(
        f"ingest {target_opt} {payments_opt} {rates_opt} {alerts_opt} {progress_opt} --start earliest"
    )
    run(
        f"daily-batch {target_opt} {lake_opt} --day 2024-01-15 --catalog {tmp_path}/catalogue.csv"
    )
    run(f"daily-export {target_opt} {lake_opt} --day 2024-01-15")
    run(f"sql 'SELECT max(amount) FROM payments' {target_opt}")

    warehouse = Warehouse(spark, f"{tmp_path}/target")
    for table in (PAYMENTS, FX_RATES):
        target_df = warehouse.read(table)
        source_df = read_table(spark, awkward, table)
        assert_same_rows(
            collect_rows(target_df.drop("created_at")),
            collect_rows(source_df.drop("created_at")),
        )
    assert [
        str(price) for price in collect_values(warehouse.read(PRODUCTS), "price_usd")
    ] == ["12.52"]
    assert all(
        data_files(tmp_path / "lake" / name)
        for name in ("batch", "paiements", "anomalies", "stats")
    )
    assert "9999999999999.99" in capsys.readouterr().out


def test_parses_kafka_topics_and_start_times(spark, tmp_path):
    (tmp_path / "kafka").write_text("kafka.security.protocol=SSL\n")
    command = (
        "watch-current-rates --rates kafka://a:9092,b:9092/rates --progress p --max-batch 9 "
        f"--start 2024-01-15T13:00+01:00 --kafka-options {tmp_path}/kafka"
    )
    invocation = Invocation(build_parser().parse_args(command.split()))
    options = {"kafka.security.protocol": "SSL"}
    assert invocation.topic("rates") == KafkaTopic(
        invocation.spark, "a:9092,b:9092", "rates", 9, options
    )
    assert invocation.consumer.start == NOON


def test_query_reads_warehouse_seed_data_and_later_writes(awkward, tmp_path, saved):
    warehouse_opt = create_test_warehouse(tmp_path, awkward)
    loads = saved(f"history-load {warehouse_opt} --data {awkward} --delivery spring")
    n_loaded = sum(load["n_rows"] for load in loads if load["loaded"])
    before, after = (
        saved(f"query table_counts --data {data_dir}")
        for data_dir in (awkward, tmp_path)
    )
    n_added = sum(row["n_rows"] for row in after) - sum(row["n_rows"] for row in before)
    assert n_added == n_loaded > 0


def test_invalid_path_is_not_treated_as_empty_warehouse(spark, awkward, tmp_path):
    with pytest.raises(SystemExit, match="No warehouse"):
        run(f"daily-stats --warehouse {tmp_path}/mistyped")
    with pytest.raises(SystemExit, match="no tables"):
        create_test_warehouse(tmp_path / "new", tmp_path / "mistyped")
    with pytest.raises(SystemExit, match="not empty"):
        create_test_warehouse(awkward)


def test_day_option_overrides_query_date(awkward, saved):
    (kpis,) = saved(f"query day_kpis --data {awkward} --day 2024-01-02")
    assert kpis["n_payments"] == 1
    with pytest.raises(SystemExit, match="does not take --day"):
        run(f"query global_stats --data {awkward} --day 2024-01-02")


def test_masking_query_requires_secret(awkward, tmp_path, saved):
    command = f"query pseudonymize_payments --data {awkward}"
    with pytest.raises(SystemExit, match="needs --secret-file"):
        saved(command)
    (tmp_path / "secret").write_text("made up for the test")
    tokens = {
        row["client_token"]
        for row in saved(f"{command} --secret-file {tmp_path}/secret")
    }
    assert len(tokens) > 1


def test_reconciles_and_migrates_lake_files(spark, tmp_path, saved):
    seed_dir = write_tables(tmp_path / "seed", payments=[payment("a"), payment("b")])
    warehouse_opt = create_test_warehouse(tmp_path / "warehouse", seed_dir)
    lake_opt = f"--lake {tmp_path}/lake"
    run(f"lake-backfill {warehouse_opt} {lake_opt}")
    # Inject a synthetic malformed CSV line.
    (data_files(tmp_path / "lake")[0].parent / "extra.csv").write_text("cut,off\n")
    (report,) = saved(f"lake-reconcile {warehouse_opt} {lake_opt}")
    assert [report[name] for name in ("day", "n_missing", "n_extra", "n_invalid")] == [
        DAY,
        0,
        1,
        1,
    ]
    for _ in range(2):
        run(f"lake-migrate {lake_opt} --output {tmp_path}/typed")
    migrated_df = read_table(spark, f"{tmp_path}/typed", PAYMENTS, [DAY])
    assert sorted(collect_values(migrated_df, "transaction_id")) == ["a", "b"]
    assert collect_values(
        spark.read.parquet(f"{tmp_path}/typed/quarantine"), "line_text"
    ) == ["cut,off"]


def test_loads_rule_thresholds_from_file(spark, tmp_path):
    messages = log(
        payment_json("small", montant=900), payment_json("large", montant=1000)
    )
    payments_opt = PAYMENT_LOG_OPTION.format(
        data=write_tables(tmp_path / "data", payment_messages=messages)
    )
    (tmp_path / "rules").write_text(
        '{"large_amount": 999, "allowed_countries": ["SN"]}'
    )
    alerts_topic = FolderTopic(spark, f"{tmp_path}/alerts")
    options = (
        f"--progress {tmp_path}/progress --rules {tmp_path}/rules --start earliest"
    )
    run(f"alert-stream {payments_opt} --alerts {alerts_topic.path} {options}")
    assert collect_values(alerts_topic.read(), "msg_key") == ["large"]


def test_erasure_propagates_to_new_warehouse_and_lake(spark, awkward, tmp_path, saved):
    old_warehouse_opt = create_test_warehouse(tmp_path / "old", awkward)
    lake_opt = f"--lake {tmp_path}/lake"
    run(f"lake-backfill {old_warehouse_opt} {lake_opt} --days {DAY}")
    run(f"erase {old_warehouse_opt} --data {awkward} --output {tmp_path}/erased")
    new_warehouse_opt = create_test_warehouse(tmp_path / "new", tmp_path / "erased")
    run(f"lake-repair {new_warehouse_opt} {lake_opt}")

    assert all(
        row["is_current"] for row in saved(f"lake-audit {new_warehouse_opt} {lake_opt}")
    )
    exported_client_ids = set(
        collect_values(Lake(spark, f"{tmp_path}/lake").read(SNAPSHOTS), "client_id")
    )
    clients = saved(
        f"sql 'SELECT DISTINCT client_id FROM paiements' --database-names {new_warehouse_opt}"
    )
    assert {row["client_id"] for row in clients} == exported_client_ids
    assert "odd" in exported_client_ids and "c1" not in exported_client_ids


def test_phone_encryption_round_trips_with_secret_file(spark, awkward, tmp_path, saved):
    (tmp_path / "secret").write_text("made up for the test\n")
    secret_opt = f"--secret-file {tmp_path}/secret"
    encrypted_dir = f"{tmp_path}/copy"
    warehouse_opt = create_test_warehouse(tmp_path / "warehouse", awkward)
    run(f"encrypt-phones {warehouse_opt} {secret_opt} --output {encrypted_dir}")
    decrypted_rows = saved(f"decrypt-phones --encrypted {encrypted_dir} {secret_opt}")
    expected_phones = dict(
        collect_values(read_table(spark, awkward, PAYMENTS), "transaction_id", "phone")
    )
    assert {
        row["transaction_id"]: row["phone"] for row in decrypted_rows
    } == expected_phones


@pytest.mark.parametrize(
    ("model", "training"), [("fraud", "--data {data} {since}"), ("outliers", "")]
)
def test_saved_model_reproduces_training_scores(
    awkward, tmp_path, saved, model, training
):
    path_opts = f"{create_test_warehouse(tmp_path / 'warehouse', awkward)} --model {tmp_path}/model"
    since_opt = f"--since {DAY}"
    training_scores = saved(
        f"train-{model} {path_opts} {training.format(data=awkward, since=since_opt)}"
    )
    inference_scores = saved(f"score-{model} {path_opts} {since_opt}")
    assert inference_scores and all(row in training_scores for row in inference_scores)
