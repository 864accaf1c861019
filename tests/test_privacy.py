"""Erasure, pseudonyms and encryption. The secrets here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paytide.privacy import erasure, masking, queries
from paytide.schemas import ANOMALIES, PAYMENT_MESSAGES, PAYMENT_REVIEWS, PAYMENTS
from paytide.sources.warehouse import Warehouse, read_table
from tests.builders import make_df, payment, write_tables
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    query_duckdb,
    run_reference_sql,
    collect_rows,
    collect_values,
)

_ERASED_PAYMENTS_SQL = "(FROM payments SEMI JOIN erasure_requests USING (client_id))"
REMAINING_ROWS_SQL = {
    PAYMENTS: "FROM payments ANTI JOIN erasure_requests USING (client_id)",
    ANOMALIES: f"FROM anomalies ANTI JOIN {_ERASED_PAYMENTS_SQL} USING (transaction_id)",
    PAYMENT_REVIEWS: f"FROM payment_reviews ANTI JOIN {_ERASED_PAYMENTS_SQL} USING (transaction_id)",
    PAYMENT_MESSAGES: "FROM payment_messages ANTI JOIN erasure_requests ON msg_key = client_id",
}


def test_erasure_can_be_rerun_after_failure_and_preserves_other_rows(
    spark, generated, tmp_path
):
    class FailingWarehouse(Warehouse):
        def read(self, table, *args):
            if table == ANOMALIES:
                raise OSError("made-up outage")
            return super().read(table, *args)

    output_dir = tmp_path / "erased"
    with pytest.raises(OSError, match="made-up outage"):
        erasure.erase_clients(
            FailingWarehouse(spark, str(tmp_path), generated),
            generated,
            str(output_dir),
        )
    assert (output_dir / "payments.parquet").exists() and not list(
        output_dir.glob("*receipts*")
    )

    receipts_df = erasure.erase_clients(
        Warehouse(spark, str(tmp_path), generated), generated, str(output_dir)
    )
    assert_same_rows(
        collect_rows(receipts_df), run_reference_sql(generated, "client_erasure_job")
    )
    for table, sql in REMAINING_ROWS_SQL.items():
        assert_same_rows(
            collect_rows(read_table(spark, str(output_dir), table)),
            query_duckdb(generated, sql),
        )


def test_erasure_refuses_to_overwrite_its_inputs(spark, tmp_path, empty):
    data_dir = write_tables(tmp_path / "tables", payments=[payment("t")])
    for seed_dir, input_dir in [(data_dir, empty), (empty, data_dir)]:
        warehouse = Warehouse(spark, str(tmp_path), seed_dir)
        with pytest.raises(ValueError, match="seed or another input"):
            erasure.erase_clients(warehouse, input_dir, f"file://{data_dir}/")
    assert read_table(spark, data_dir, PAYMENTS).count() == 1


@pytest.mark.parametrize(
    ("erased_client", "n_expected"), [("c1", 1), ("someone else", 2)]
)
def test_verify_erasure_detects_unerased_or_missing_rows(
    spark, erased_client, n_expected
):
    erased_clients_df = spark.range(1).select(F.lit(erased_client).alias("client_id"))
    erasure_keys = erasure.ErasureKeys.of(erased_clients_df, "client_id")
    with pytest.raises(erasure.ErasureError):
        erasure.verify_erasure(
            make_df(spark, PAYMENTS, [payment("t")]), erasure_keys, n_expected
        )


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_tokens_map_one_to_one_to_original_values(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    original_rows = collect_by_key(
        read_table(spark, data_dir, PAYMENTS), "transaction_id"
    )
    masked_rows = collect_by_key(
        queries.pseudonymize_payments(spark, data_dir, "one"), "transaction_id"
    )
    for source_col, token_col in (
        ("client_id", "client_token"),
        ("phone", "phone_token"),
    ):
        pairs = {
            (row.pop(source_col), masked_rows[txn_id].pop(token_col))
            for txn_id, row in original_rows.items()
        }
        assert (
            len(pairs)
            == len({plaintext for plaintext, _ in pairs})
            == len({token for _, token in pairs})
        )
        for plaintext, token in pairs:
            assert (
                token is None
                if plaintext is None
                else re.fullmatch("[0-9a-f]{64}", token)
            )
    assert masked_rows == original_rows


def test_tokens_depend_on_secret_and_column(spark):
    df = make_df(spark, PAYMENTS, [payment("t", client_id="same", phone="same")])
    tokens, same_secret_tokens, other_secret_tokens = (
        collect_values(masking.pseudonymize(df, secret), "client_token", "phone_token")[
            0
        ]
        for secret in ("one", "one", "two")
    )
    assert tokens == same_secret_tokens and len({*tokens, *other_secret_tokens}) == 4


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_phone_encryption_round_trips_with_unique_ciphertexts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    phones = dict(
        collect_values(read_table(spark, data_dir, PAYMENTS), "transaction_id", "phone")
    )
    rows = collect_rows(queries.encrypt_phone_numbers(spark, data_dir, "one"))
    assert {row["transaction_id"]: row["phone_restored"] for row in rows} == phones
    ciphertexts = {row["phone_cipher"] for row in rows} - {None, *phones.values()}
    assert len(ciphertexts) == sum(phone is not None for phone in phones.values())


def test_decryption_returns_null_for_wrong_secret_or_tampered_data(spark):
    encrypted_df = masking.encrypt_phones(
        make_df(spark, PAYMENTS, [payment("t")]), "one"
    )
    assert "phone" not in encrypted_df.columns
    cases = [
        (encrypted_df, "two"),
        (encrypted_df.withColumn("phone_cipher", F.reverse("phone_cipher")), "one"),
        (
            encrypted_df.withColumn("phone_cipher", F.substring("phone_cipher", 1, 8)),
            "one",
        ),
        (encrypted_df.withColumn("phone_cipher", F.lit("not hexadecimal")), "one"),
        (encrypted_df.withColumn("transaction_id", F.lit("another")), "one"),
    ]
    for df, secret in cases:
        assert collect_values(masking.decrypt_phones(df, secret), "phone") == [None]
