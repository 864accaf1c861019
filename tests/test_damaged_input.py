"""Randomly damaged messages and lines, all made up for the tests, against plain Python."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from paytide.catalog.feed import parse_lines
from paytide.ingest.decode import PAYMENT_FIELDS, decode_payments, decode_rates
from paytide.schemas import CATALOG_LINES, MESSAGE_LOG
from tests.builders import DAY, make_df, lines, log, payment_json, rate_json
from tests.compare import collect_values

MUTATION_FRAGMENTS = [
    *'{}[]",:\\ \t\n\x00\x1f\x7f\xa0\ufeff-+.eE09é😀/',
    "null",
    "\\u0041",
    '"x":1,',
    "//",
]
EDGE_CASE_VALUES = [
    "null",
    "true",
    '""',
    '"7"',
    "[]",
    "{}",
    '{"a": 1, "a": 2}',
    "{1: 2}",
    '[{"b": [1]}]',
    "-Infinity",
    "1.005",
    "9" * 45,
]
EDGE_CASE_NUMBERS = [
    "-0",
    "0e0",
    "0e99",
    "1E+2",
    "-0.0000005",
    "1e-400",
    "1e400",
    "0." + "9" * 45,
    "9" * 13 + ".994",
]


def generate_corrupted_texts(valid_text: str, count: int) -> list[str]:
    rng = random.Random(3)

    def mutate(text: str) -> str:
        start = rng.choice(
            [0, len(text), *(rng.randrange(len(text)) for _ in range(20))]
        )
        return (
            text[:start]
            + rng.choice(["", *MUTATION_FRAGMENTS])
            + text[start + rng.randrange(3) :]
        )

    return [mutate(rng.choice([valid_text, mutate(valid_text)])) for _ in range(count)]


def generate_edge_case_messages(valid_json: str, numeric_key: str) -> list[str]:
    payload = json.loads(valid_json)
    return [
        json.dumps(payload | {key: "?"}).replace('"?"', value)
        for key in [*payload, "extra"]
        for value in EDGE_CASE_VALUES
        + (EDGE_CASE_NUMBERS if key == numeric_key else [])
    ]


def generate_json_injections(valid_json: str) -> list[str]:
    """Return invalid messages that would parse as JSON if embedded in a wrapper array."""
    prefixes = ['],"items":[', '{}],"items":[', '{}],"items":[{},', "{},"]
    return [prefix + valid_json for prefix in prefixes] + [
        valid_json + ",{}",
        valid_json + '],"x":[0',
        "null",
    ]


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_strict_json_object(text: str) -> dict | None:
    try:
        payload = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def round_to_decimal(number: str, scale: int, integer_digits: int) -> Decimal | None:
    if abs(Decimal(number)) >= 10**integer_digits:
        return None
    value = Decimal(number).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return value if abs(value) < 10**integer_digits else None


def is_iso_timestamp(value) -> bool:
    try:
        datetime.strptime(value.partition(".")[0], "%Y-%m-%dT%H:%M:%S")
    except (AttributeError, ValueError):
        return False
    return bool(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", value))


def is_too_long(value, max_length: int | None) -> bool:
    if value is None or max_length is None:
        return False
    return len(value if isinstance(value, str) else json.dumps(value)) > max_length


def validate_payment(text: str) -> tuple[str | None, Decimal | None, bool]:
    payload = parse_strict_json_object(text)
    if payload is None:
        return "bad_json", None, False
    is_number = isinstance(payload.get("montant"), RawJsonNumber)
    amount = round_to_decimal(payload["montant"], 2, 13) if is_number else None
    values = {field: payload.get(field.external_name) for field in PAYMENT_FIELDS}
    is_missing_required = any(
        field.required and value is None for field, value in values.items()
    )
    violations = {
        "missing_field": is_missing_required
        or not payload.keys() >= {"devise", "statut"},
        "bad_amount": amount is None,
        "bad_time": not is_iso_timestamp(payload.get("timestamp_transaction")),
        "too_long": any(
            is_too_long(value, field.max_length) for field, value in values.items()
        ),
    }
    is_readable = is_number and payload.get("transaction_id") is not None
    return next(filter(violations.get, violations), None), amount, is_readable


def validate_rate(text: str) -> tuple[str | None, Decimal | None]:
    payload = parse_strict_json_object(text)
    if payload is None:
        return "bad_json", None
    raw_rate = payload.get("taux")
    is_number = isinstance(raw_rate, str) and re.fullmatch(
        r"-?\d+(\.\d+)?([eE][+-]?\d+)?", raw_rate
    )
    rate = round_to_decimal(raw_rate, 6, 4) if is_number else None
    max_lengths = {"devise_source": 3, "devise_cible": 3, "source": 50}
    violations = {
        "missing_field": raw_rate is None or payload.get("timestamp", "") is None,
        "bad_rate": rate is None,
        "bad_time": "timestamp" in payload
        and not is_iso_timestamp(payload["timestamp"]),
        "too_long": any(
            is_too_long(payload.get(key), max_length)
            for key, max_length in max_lengths.items()
        ),
    }
    return next(filter(violations.get, violations), None), rate


def parse_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif state == ("plain" if character == '"' else "closed"):
            return None
        elif character == '"':
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return fields if state != "quoted" and len(fields) == 7 else None


def test_payment_decoding_matches_reference(spark):
    valid_json = payment_json("t", montant=1234.565)
    messages = (
        generate_corrupted_texts(valid_json, 5_000)
        + generate_edge_case_messages(valid_json, "montant")
        + generate_json_injections(valid_json)
    )
    decoded_df = decode_payments(make_df(spark, MESSAGE_LOG, log(*messages)))
    actual = collect_values(decoded_df, "msg_value", "reason", "amount", "readable")
    assert len(actual) == len(messages)
    assert [row for row in actual if row[1:] != validate_payment(row[0])] == []


def test_non_string_values_preserve_raw_json_text(spark):
    raw_ids = [
        "1.10",
        "1.1",
        "1.10E+2",
        "-0",
        "1e400",
        "true",
        '[1.50,{"a 1":-2e0,"b":"3.0"}]',
    ]
    messages = [
        payment_json("?").replace('"?"', raw_id).replace('"SN"', "1e2")
        for raw_id in raw_ids
    ]
    decoded_df = decode_payments(make_df(spark, MESSAGE_LOG, log(*messages)))
    actual = collect_values(decoded_df, "transaction_id", "country", "reason")
    assert actual == [(raw_id, "1e2", None) for raw_id in raw_ids]


def test_rate_decoding_matches_reference(spark):
    valid_json = rate_json(0.0016645)
    messages = (
        generate_corrupted_texts(valid_json, 5_000)
        + generate_edge_case_messages(valid_json, "taux")
        + generate_json_injections(valid_json)
    )
    decoded_df = decode_rates(make_df(spark, MESSAGE_LOG, log(*messages)))
    actual = collect_values(decoded_df, "msg_value", "reason", "rate")
    assert len(actual) == len(messages)
    assert [row for row in actual if row[1:] != validate_rate(row[0])] == []


def test_catalog_parsing_matches_reference(spark):
    csv_lines = generate_corrupted_texts(
        'p1,"Pan, 14"" wide",Kitchen,7500,5,"Depot",2024-01-01', 5_000
    )
    parsed_df = parse_lines(make_df(spark, CATALOG_LINES, lines(DAY, *csv_lines)))
    for line, reason, name in collect_values(parsed_df, "line_text", "reason", "name"):
        fields = parse_csv_line(line)
        assert (reason == "bad_shape") == (fields is None), line
        assert name == (fields and fields[1] or None), line
