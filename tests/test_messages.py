"""Decoding, screening and encoding messages. The broken ones are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from paytide.ingest import quality
from paytide.ingest.decode import decode_payments, decode_rates
from paytide.schemas import FX_RATES, MESSAGE_LOG
from paytide.sources.warehouse import Warehouse, read_table
from paytide.trial import get_payment_topic
from tests.builders import (
    ABSENT,
    ARRIVAL_TIME,
    NOON,
    make_df,
    log,
    payment_json,
    rate_json,
)
from tests.compare import collect_values

VALID_PAYMENT_JSON = payment_json("t")

PAYMENTS_BY_REJECT_REASON = {
    None: [
        VALID_PAYMENT_JSON,
        f" \n{VALID_PAYMENT_JSON}\t",
        VALID_PAYMENT_JSON.replace(", ", ",\n"),
        VALID_PAYMENT_JSON.replace('"montant"', '"m\\u006fntant"'),
        VALID_PAYMENT_JSON.replace("1000.0", "1.275e5"),
        payment_json("t", devise=None, statut=None),
        payment_json(
            "t",
            pays=ABSENT,
            numero_telephone=ABSENT,
            client_id=ABSENT,
            produit_id=ABSENT,
        ),
        payment_json("😀" * 100, montant=9999999999999.99),
        payment_json("t", damage="x", items=[1], _seal=2, MONTANT="x"),
    ],
    "bad_json": [
        None,
        "",
        "ping",
        "null",
        "5",
        f"[{VALID_PAYMENT_JSON}]",
        VALID_PAYMENT_JSON[:-1],
        VALID_PAYMENT_JSON + "}",
        VALID_PAYMENT_JSON + "]}",
        VALID_PAYMENT_JSON + VALID_PAYMENT_JSON,
        f"{VALID_PAYMENT_JSON},{VALID_PAYMENT_JSON}",
        VALID_PAYMENT_JSON.replace('"', "'"),
        VALID_PAYMENT_JSON.replace("}", ",}"),
        VALID_PAYMENT_JSON.replace("1000.0", "NaN"),
        VALID_PAYMENT_JSON.replace("1000.0", "0100"),
        VALID_PAYMENT_JSON.replace('"p1"', '"p\n1"'),
        VALID_PAYMENT_JSON.replace('"p1"', '"p\\q'),
        VALID_PAYMENT_JSON + " // note",
    ],
    "missing_field": [
        "{}",
        payment_json(None),
        payment_json("t", montant=None),
        payment_json("t", montant=ABSENT, nested={"montant": 5}),
        payment_json("t", montant="x", devise=ABSENT),
        payment_json("t", statut=ABSENT),
        payment_json("t", methode_paiement=None),
    ],
    "bad_amount": [
        payment_json("t", montant="1000"),
        payment_json("t", montant=True),
        payment_json("t", montant=[1], timestamp_transaction="x"),
        VALID_PAYMENT_JSON.replace("1000.0", "9999999999999.995"),
        VALID_PAYMENT_JSON.replace("1000.0", "1e400"),
    ],
    "bad_time": [
        payment_json("t", timestamp_transaction=text, devise="LONG")
        for text in [
            "",
            "2024-01-15",
            "2024-01-15 12:00:00",
            "2024-01-15T12:00:00Z",
            "2024-01-15T12:00:00\n",
            "2024-01-15T12:00:00.",
            "2024-01-15T12:00:00.1234567",
            "2024-01-15T24:00:00",
            "2024-01-15T23:59:60",
            "2023-02-29T12:00:00",
            "0000-01-01T00:00:00",
            20240115,
        ]
    ],
    "too_long": [
        payment_json("😀" * 101),
        payment_json("t", devise="FCFA"),
        payment_json("t", pays=1234),
    ],
}

RATES_BY_REJECT_REASON = {
    None: [
        rate_json(0),
        rate_json(-1),
        rate_json("1.5e-3"),
        rate_json(1, taux_inverse="x"),
        '{"taux":1}',
    ],
    "bad_json": [None, "{'taux': 1}", '[{"taux": 1}]'],
    "missing_field": ["{}", rate_json(None), rate_json("x", timestamp=None)],
    "bad_rate": [
        rate_json(rate)
        for rate in ("n/a", " 1", "NaN", "1e99999999999", True, 9999.9999995)
    ],
    "bad_time": [rate_json(1, timestamp="noon"), rate_json(1, timestamp=5)],
    "too_long": [rate_json(1, devise_cible="EURO"), rate_json(1, source="x" * 51)],
}

LARGE = "MONTANT_SUSPECT"
BLOCKED = "PAYS_BLOQUE"
FAILURE = "ECHEC_MONTANT_ELEVE"
RULE_CASES = [
    (45_230, "SN", "SUCCESS", []),
    (500_000, "SN", "SUCCESS", []),
    (500_000.004, "SN", "SUCCESS", [(LARGE, "MEDIUM")]),
    (1_000_000, "GN", "PENDING", [(LARGE, "MEDIUM")]),
    (1_000_000.01, "SN", "SUCCESS", [(LARGE, "HIGH")]),
    (100_000, "SN", "FAILED", []),
    (100_000.01, "SN", "FAILED", [(FAILURE, "MEDIUM")]),
    (200_000, "SN", None, []),
    (200_000, "SN", "failed", []),
    (-5, "SN", "FAILED", []),
    (1_000, None, "SUCCESS", [(BLOCKED, "CRITICAL")]),
    (1_000, "sn", "SUCCESS", [(BLOCKED, "CRITICAL")]),
    (600_000, "SN", ABSENT, [(LARGE, "MEDIUM")]),
    ("600000", "FR", "SUCCESS", []),
    (
        2_000_000,
        "FR",
        "FAILED",
        [(LARGE, "HIGH"), (BLOCKED, "CRITICAL"), (FAILURE, "MEDIUM")],
    ),
]


def decoded(spark, *messages, decode=decode_payments):
    return decode(make_df(spark, MESSAGE_LOG, log(*messages)))


def parse_strict_json_object(text: str) -> dict:
    return json.loads(text, parse_float=Decimal, parse_constant=pytest.fail)


@pytest.mark.parametrize(
    ("decode", "cases"),
    [
        (decode_payments, PAYMENTS_BY_REJECT_REASON),
        (decode_rates, RATES_BY_REJECT_REASON),
    ],
)
def test_reject_reason_is_first_failed_validation(spark, decode, cases):
    expected = [
        (message, reason) for reason, messages in cases.items() for message in messages
    ]
    decoded_df = decoded(spark, *(message for message, _ in expected), decode=decode)
    assert collect_values(decoded_df, "msg_value", "reason") == expected


def test_amounts_round_as_exact_decimals_and_other_values_cast_to_string(spark):
    messages = [
        VALID_PAYMENT_JSON.replace("1000.0", raw_amount)
        for raw_amount in ("1.005", "-2.675", "1.0049999999999999999", "5E-3")
    ]
    assert collect_values(decoded(spark, *messages), "amount") == [
        Decimal(n) for n in ("1.01", "-2.68", "1", "0.01")
    ]
    coerced_df = decoded(spark, payment_json(42, statut=False, client_id=[1]))
    assert collect_values(coerced_df, "transaction_id", "status", "client_id") == [
        ("42", "false", "[1]")
    ]


def test_rate_defaults_apply_only_to_missing_keys(spark):
    messages = '{"taux": 0.0016645}', rate_json(
        1, devise_source=None, devise_cible=None, source=None
    )
    assert collect_values(
        decoded(spark, *messages, decode=decode_rates), *FX_RATES.columns
    ) == [
        ("XOF", "USD", Decimal("0.001665"), ARRIVAL_TIME, "Kafka"),
        (None, None, 1, NOON, None),
    ]


def test_quality_failures_are_written_with_failed_check_names(spark, tmp_path):
    failing_messages = payment_json("t", montant=0, statut=None), payment_json(
        "u", numero_telephone="77"
    )
    messages = VALID_PAYMENT_JSON, "ping", *failing_messages
    warehouse = Warehouse(spark, str(tmp_path))
    quality.run_quality_checks(make_df(spark, MESSAGE_LOG, log(*messages)), warehouse)
    failures_df = warehouse.read(quality.QUALITY_FAILURES)
    assert dict(collect_values(failures_df, "msg_value", "failed_checks")) == {
        messages[2]: ["amount_positive", "status_known", "id_unique"],
        messages[3]: ["phone_format"],
    }


def with_iso_timestamps(rows: list[dict]) -> list[dict]:
    return [
        {
            name: value.isoformat() if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in rows
    ]
