"""Table schemas: column types, constraints and external name mappings.

The library uses English column names internally. Messages, export files and the operational
database use French names, which are defined here and mapped only on ingestion and export.
"""

from __future__ import annotations

from dataclasses import dataclass

TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"
RATE = "decimal(10,6)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in Unicode code points."""

    name: str
    type: str
    external_name: str | None = None
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table schema. ``time_column`` determines the day partition; ``key`` is the primary key."""

    name: str
    fields: tuple[Field, ...]
    external_name: str | None = None
    time_column: str | None = None
    key: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        name: str,
        /,
        *,
        key: tuple[str, ...] = (),
        time: str | None = None,
        **types: str,
    ) -> Table:
        """Define a table without constraints from ``column=type`` pairs."""
        fields = tuple(
            Field(col_name, data_type) for col_name, data_type in types.items()
        )
        return cls(name, fields, time_column=time, key=key)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST(`{field.name}` AS {field.type}) `{field.name}`"
            for field in self.fields
        ]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the given order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def without(self, *names: str) -> tuple[Field, ...]:
        """Return all fields except the named ones, in schema order."""
        return tuple(field for field in self.fields if field.name not in names)


PAYMENTS = Table(
    "payments",
    (
        Field(
            "transaction_id", "string", "transaction_id", required=True, max_length=100
        ),
        Field("amount", MONEY, "montant", required=True),
        Field("currency", "string", "devise", max_length=3),
        Field("method", "string", "methode_paiement", required=True, max_length=50),
        Field("phone", "string", "numero_telephone", max_length=20),
        Field("country", "string", "pays", max_length=3),
        Field("txn_ts", TIMESTAMP, "timestamp_transaction", required=True),
        Field("status", "string", "statut", max_length=20),
        Field("client_id", "string", "client_id", max_length=100),
        Field("product_id", "string", "produit_id", max_length=100),
        Field("created_at", TIMESTAMP, "created_at"),
    ),
    external_name="paiements",
    time_column="txn_ts",
    key=("transaction_id",),
)

ANOMALIES = Table(
    "anomalies",
    (
        Field(
            "transaction_id", "string", "transaction_id", required=True, max_length=100
        ),
        Field("anomaly_type", "string", "type_anomalie", required=True, max_length=100),
        Field("description", "string", "description"),
        Field("amount", MONEY, "montant"),
        Field("method", "string", "methode_paiement", max_length=50),
        Field("country", "string", "pays", max_length=3),
        Field("detected_at", TIMESTAMP, "timestamp_detection"),
        Field("severity", "string", "severite", max_length=20),
        Field("resolved", "boolean", "resolu"),
    ),
    external_name="anomalies",
    time_column="detected_at",
)

FX_RATES = Table(
    "fx_rates",
    (
        Field("base", "string", "devise_source", max_length=3),
        Field("quote", "string", "devise_cible", max_length=3),
        Field("rate", RATE, "taux", required=True),
        Field("collected_at", TIMESTAMP, "timestamp_collecte", required=True),
        Field("source", "string", "source", max_length=50),
    ),
    external_name="taux_change",
    time_column="collected_at",
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", "string", "produit_id", required=True, max_length=100),
        Field("name", "string", "nom", required=True, max_length=255),
        Field("category", "string", "categorie", max_length=100),
        Field("price_xof", MONEY, "prix_xof", required=True),
        Field("price_usd", MONEY, "prix_usd"),
        Field("stock", "int", "stock"),
        Field("supplier", "string", "fournisseur", max_length=255),
        Field("added_on", "date", "date_ajout"),
        Field("updated_at", TIMESTAMP, "date_maj"),
    ),
    external_name="produits",
    key=("product_id",),
)

DAILY_STATS = Table(
    "daily_stats",
    (
        Field("stat_date", "date", "date_stats", required=True),
        Field("n_payments", "bigint", "total_transactions"),
        Field("total_amount", TOTAL, "montant_total_xof"),
        Field("mean_amount", MONEY, "montant_moyen_xof"),
        Field("n_wave", "bigint", "nb_paiements_wave"),
        Field("n_orange", "bigint", "nb_paiements_orange"),
        Field("n_anomalies", "bigint", "nb_anomalies"),
        Field("mean_rate", RATE, "taux_change_moyen"),
        Field("created_at", TIMESTAMP, "created_at"),
    ),
    external_name="stats_quotidiennes",
    key=("stat_date",),
)

STORED_TABLES = (PAYMENTS, ANOMALIES, FX_RATES, PRODUCTS, DAILY_STATS)

MESSAGE_LOG = Table.of(
    "messages",
    msg_offset="bigint",
    msg_partition="int",
    msg_key="string",
    msg_value="string",
    received_at=TIMESTAMP,
)
PAYMENT_MESSAGES = Table("payment_messages", MESSAGE_LOG.fields)
RATE_MESSAGES = Table("rate_messages", MESSAGE_LOG.fields)

# Sort columns that order a message log by arrival.
ARRIVAL_ORDER = ("received_at", "msg_partition", "msg_offset")

CATALOG_LINES = Table.of(
    "catalog_lines", line_id="bigint", feed_date="date", line_text="string"
)
PAYMENT_EXPORT_LINES = Table.of(
    "payment_export_lines",
    key=("line_id",),
    line_id="bigint",
    export_date="date",
    line_text="string",
)

# Bulk import tables have no constraints and store amounts and rates as doubles.
PAYMENT_IMPORTS = Table.of(
    "payment_imports",
    load_id="bigint",
    **{field.name: field.type for field in PAYMENTS.without("created_at")}
    | {"amount": "double"},
)
RATE_IMPORTS = Table.of(
    "rate_imports", load_id="bigint", **FX_RATES.types | {"rate": "double"}
)

PAYMENT_REVIEWS = Table.of(
    "payment_reviews",
    transaction_id="string",
    is_fraud="boolean",
    reviewed_at=TIMESTAMP,
)
ERASURE_REQUESTS = Table.of(
    "erasure_requests", request_id="bigint", client_id="string", requested_at=TIMESTAMP
)
