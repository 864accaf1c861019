"""Synthetic tables with low-cardinality columns, so ties, duplicates and nulls often co-occur."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from paytide.catalog.feed import HEADER
from tests import builders
from tests.builders import ABSENT, DAY

_AMOUNTS = (
    0,
    -5,
    0.01,
    1,
    1,
    1,
    2,
    2.5,
    3,
    100_000,
    100_000.01,
    500_000,
    600_000,
    1_000_001,
)
_METHODS = ("WAVE", "WAVE", "ORANGE_MONEY", "wave", "")
_COUNTRIES = ("SN", "SN", "ML", "FR", "", None)
_STATUSES = ("SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "PENDING", "", None)


def generate_dense_tables(seed: int = 2) -> dict[str, list[dict]]:
    gen = _RandomRowGenerator(seed)
    return {
        "payments": [gen.payment(f"t{index}") for index in range(800)],
        "anomalies": [gen.anomaly() for _ in range(300)],
        "fx_rates": [gen.quote() for _ in range(200)],
        "products": [gen.product(f"p{index}") for index in range(30)],
        "daily_stats": [
            builders.stats_row(DAY - timedelta(days)) for days in (1, 2, 7)
        ],
        "payment_messages": gen.log(gen.payment_message() for _ in range(800)),
        "rate_messages": gen.log(gen.rate_message() for _ in range(100)),
        "catalog_lines": [
            line for days in (0, 1, 4) for line in gen.catalog_file(days)
        ],
        "payment_imports": [
            gen.imported(gen.payment(gen.transaction())) for _ in range(200)
        ],
        "rate_imports": [gen.imported(gen.quote()) for _ in range(100)],
        "payment_reviews": [gen.review() for _ in range(800)],
        "erasure_requests": [
            {"request_id": index, "client_id": gen.client(), "requested_at": gen.time()}
            for index in range(8)
        ],
    }


class _RandomRowGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def mostly(self, common_value, rare_value=None):
        return common_value if self.random() > 0.1 else rare_value

    def time(self) -> datetime:
        return builders.at(
            days=self.one_of(0, 0, 0, 1, -1, -7, -15, -29, -30, -36),
            hours=self.one_of(0, 0, 1, -12, 11),
            minutes=self.one_of(0, 0, 2, 5, 10, 30, 60),
            microseconds=self.one_of(0, 0, 0, 1, -1),
        )

    def transaction(self) -> str:
        return f"t{self.one_of(1, self.randrange(900), self.randrange(3_000))}"

    def client(self) -> str | None:
        return self.mostly(
            self.one_of("hot", "hot", "", "😀", "￮", f"c{self.randrange(80)}")
        )

    def product_id(self) -> str:
        return self.one_of("p0", "p0", "P0", "", f"p{self.randrange(40)}")

    def payment(self, transaction_id: str) -> dict:
        return builders.payment(
            transaction_id,
            amount=self.choice(_AMOUNTS),
            currency=self.mostly("XOF"),
            method=self.choice(_METHODS),
            phone=self.one_of(builders.phone(self.randrange(600)), "unknown", None),
            country=self.choice(_COUNTRIES),
            txn_ts=self.time(),
            status=self.choice(_STATUSES),
            client_id=self.client(),
            product_id=self.mostly(self.product_id()),
            created_at=self.mostly(self.time()),
        )

    def anomaly(self) -> dict:
        return builders.anomaly(
            self.transaction(),
            anomaly_type=self.one_of("MONTANT_SUSPECT", "PAYS_BLOQUE", ""),
            amount=self.mostly(self.choice(_AMOUNTS)),
            detected_at=self.mostly(self.time()),
            severity=self.one_of("MEDIUM", "HIGH", "CRITICAL", "", None),
            resolved=self.one_of(True, False, None),
        )

    def quote(self) -> dict:
        rate = self.one_of(0, 0.0016, 0.0017, 2.5, -0.001)
        currency = self.mostly("USD", "EUR")
        return builders.quote(
            rate, self.time(), base=self.mostly("XOF"), quote=currency
        )

    def product(self, product_id: str) -> dict:
        return builders.product(
            product_id,
            category=self.one_of("a", "a", "A", "", None),
            price_xof=self.choice(_AMOUNTS),
            stock=self.one_of(-1, 1, None),
            supplier=self.mostly("Depot"),
        )

    def catalog_file(self, day_offset: int) -> list[dict]:
        def make_line() -> str:
            price = self.one_of(1, 1, 2, "ten")
            stock = self.mostly(1, "")
            added_on = self.one_of("", "2024-01-02", "2024-01-03")
            return f"{self.product_id()},Kettle,a,{price},{stock},Depot,{added_on}"

        csv_lines = [self.mostly(make_line(), HEADER) for _ in range(90)]
        return builders.lines(DAY + timedelta(day_offset), *csv_lines)

    def payment_message(self) -> str:
        return builders.payment_json(
            self.mostly(self.transaction()),
            self.time(),
            montant=self.choice(_AMOUNTS),
            devise=self.mostly("XOF", ABSENT),
            methode_paiement=self.choice(_METHODS),
            pays=self.choice(_COUNTRIES),
            statut=self.choice(_STATUSES),
            client_id=self.client(),
        )

    def rate_message(self) -> str:
        rate = self.one_of(0, 0.0016, "0.0017", 0.00166649)
        currency = self.one_of("USD", "USD", "EUR", ABSENT, None)
        return builders.rate_json(rate, self.time(), devise_cible=currency)

    def log(self, payloads) -> list[dict]:
        return [
            message
            | {"received_at": self.time() + timedelta(days=2), "msg_key": self.client()}
            for message in builders.log(*map(self.mostly, payloads))
        ]

    def imported(self, row: dict) -> dict:
        return row | {"load_id": self.randrange(-5, 120)}

    def review(self) -> dict:
        return {
            "transaction_id": self.transaction(),
            "is_fraud": self.one_of(True, False, None),
            "reviewed_at": builders.at(days=self.one_of(0, 1)),
        }
