"""Builders for small tables. Every id, phone number and amount here is made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet

from paytide import schemas
from paytide.schemas import Table

DAY = date(2024, 1, 15)
NOON = datetime(2024, 1, 15, 12)
ARRIVAL_TIME = datetime(2024, 1, 17, 8)

# Sentinel value that omits a field from the JSON payload.
ABSENT = object()

INPUT_TABLES = (
    *schemas.STORED_TABLES,
    schemas.PAYMENT_MESSAGES,
    schemas.RATE_MESSAGES,
    schemas.CATALOG_LINES,
    schemas.PAYMENT_EXPORT_LINES,
    schemas.PAYMENT_IMPORTS,
    schemas.RATE_IMPORTS,
    schemas.PAYMENT_REVIEWS,
    schemas.ERASURE_REQUESTS,
)

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    schemas.TIMESTAMP: pyarrow.timestamp("us"),
    schemas.MONEY: pyarrow.decimal128(15, 2),
    schemas.TOTAL: pyarrow.decimal128(25, 2),
    schemas.RATE: pyarrow.decimal128(10, 6),
}


def at(**offset: float) -> datetime:
    """Return a timestamp offset from noon on the business day."""
    return NOON + timedelta(**offset)


def phone(number: int) -> str:
    return f"+221{number:09d}"


def payment(transaction_id: str, **values) -> dict:
    defaults = {
        "transaction_id": transaction_id,
        "amount": 1000,
        "currency": "XOF",
        "method": "WAVE",
        "phone": phone(1),
        "country": "SN",
        "txn_ts": NOON,
        "status": "SUCCESS",
        "client_id": "c1",
        "product_id": "p1",
        "created_at": values.get("txn_ts", NOON),
    }
    return defaults | values


def anomaly(transaction_id: str, **values) -> dict:
    defaults = {
        "transaction_id": transaction_id,
        "anomaly_type": "MONTANT_SUSPECT",
        "description": "large",
        "amount": 600_000,
        "method": "WAVE",
        "country": "SN",
        "detected_at": NOON,
        "severity": "MEDIUM",
        "resolved": False,
    }
    return defaults | values


def quote(rate, collected_at: datetime | None = NOON, **values) -> dict:
    defaults = {"base": "XOF", "quote": "USD", "source": "bank"}
    return defaults | {"rate": rate, "collected_at": collected_at} | values


def product(product_id: str, **values) -> dict:
    defaults = {
        "product_id": product_id,
        "name": "Kettle",
        "category": "Kitchen",
        "price_xof": 7500,
        "price_usd": 12,
        "stock": 5,
        "supplier": "Depot",
        "added_on": date(2023, 1, 1),
        "updated_at": at(days=-1),
    }
    return defaults | values


def stats_row(stat_date: date, **values) -> dict:
    defaults = {
        "n_payments": 1,
        "total_amount": 10,
        "mean_amount": 10,
        "n_anomalies": 0,
    }
    return defaults | {"stat_date": stat_date, "created_at": at(hours=-10)} | values


def payment_json(transaction_id, txn_ts: datetime = NOON, **values) -> str:
    defaults = {
        "transaction_id": transaction_id,
        "montant": 1000.0,
        "devise": "XOF",
        "methode_paiement": "WAVE",
        "numero_telephone": phone(1),
        "pays": "SN",
        "timestamp_transaction": txn_ts.isoformat(),
        "statut": "SUCCESS",
        "client_id": "c1",
        "produit_id": "p1",
    }
    return _to_json(defaults | values)


def rate_json(rate, collected_at: datetime = NOON, **values) -> str:
    defaults = {"devise_source": "XOF", "devise_cible": "USD", "source": "bank"}
    return _to_json(
        defaults | {"taux": rate, "timestamp": collected_at.isoformat()} | values
    )


def log(
    *values: str | None, start: datetime = ARRIVAL_TIME, first_offset: int = 0
) -> list[dict]:
    """Build messages received one second apart, assigned round-robin to three partitions."""
    return [
        {
            "msg_offset": first_offset + index,
            "msg_partition": index % 3,
            "msg_key": "c1",
            "msg_value": value,
            "received_at": start + timedelta(seconds=index),
        }
        for index, value in enumerate(values)
    ]


def lines(feed_date: date, *texts: str) -> list[dict]:
    first_line_id = feed_date.toordinal() * 100_000
    return [
        {"line_id": first_line_id + index, "feed_date": feed_date, "line_text": text}
        for index, text in enumerate(texts)
    ]


def export_lines(export_date: date, *texts: str) -> list[dict]:
    return [line | {"export_date": export_date} for line in lines(export_date, *texts)]


def make_arrow_table(table: Table, rows: list[dict]) -> pyarrow.Table:
    def build_column(name: str, dtype: str) -> pyarrow.Array:
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pyarrow.array(values, _ARROW_TYPES[dtype])

    return pyarrow.table(
        {name: build_column(name, dtype) for name, dtype in table.types.items()}
    )


def make_df(spark, table: Table, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write each input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.pop(table.name, []))
        pyarrow.parquet.write_table(arrow_table, folder / f"{table.name}.parquet")
    assert not rows_by_table, f"Unknown tables: {list(rows_by_table)}"
    return str(folder)


def _to_json(fields: dict) -> str:
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )
