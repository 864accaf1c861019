"""Temporary views for analysts who work in SQL."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from paytide.domain import SUCCESS
from paytide.functions.fields import external_names
from paytide.schemas import ANOMALIES, PAYMENTS, STORED_TABLES, TOTAL, Table
from paytide.sources.warehouse import Warehouse

ACTIVE_ANOMALIES = "active_anomalies"
DAILY_BY_METHOD = "daily_by_method"

# Spark replans SQL-defined views on every query, so they pick up new files.
_REPORT_SQL = {
    ACTIVE_ANOMALIES: """
        SELECT a.*, p.phone
        FROM ({anomalies}) a LEFT JOIN ({payments}) p ON p.transaction_id = a.transaction_id
        WHERE NOT a.resolved ORDER BY a.detected_at DESC NULLS FIRST, a.transaction_id
    """,
    DAILY_BY_METHOD: f"""
        SELECT *, CAST(total_amount / n_payments AS double) AS mean_amount
        FROM (
            SELECT CAST(txn_ts AS date) AS day, method, count(*) AS n_payments,
                CAST(sum(amount) AS {TOTAL}) AS total_amount
            FROM ({{payments}}) WHERE status = '{SUCCESS}' GROUP BY ALL
        )
        ORDER BY day DESC, method
    """,
}

# View and column names of the two reports in the operational database.
_EXTERNAL_VIEWS = {
    ACTIVE_ANOMALIES: (
        "v_anomalies_actives",
        external_names(ANOMALIES.fields + PAYMENTS.pick("phone")),
    ),
    DAILY_BY_METHOD: (
        "v_transactions_jour",
        {
            "day": "date",
            "method": "methode_paiement",
            "n_payments": "nb_transactions",
            "total_amount": "montant_total",
            "mean_amount": "montant_moyen",
        },
    ),
}


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_views(
    warehouse: Warehouse, external: bool = False, include: Collection[str] | None = None
) -> list[str]:
    """Register temp views for the five stored tables and two reports, and return their names.

    Pass ``include`` to register a subset. With ``external``, views and columns use their
    operational database names, so its queries can be reused. The SQL dialects differ: in Spark,
    a bare ``numeric`` means ``decimal(10,0)``.

    The reports and the three fact tables are live: rows written by any application are visible on
    the next read. Products and statistics are snapshots taken at registration time.
    """
    fact_sql = {
        t.name: _build_table_sql(warehouse, t) for t in STORED_TABLES if t.time_column
    }
    view_sql = fact_sql | {
        name: template.format(**fact_sql) for name, template in _REPORT_SQL.items()
    }
    tables = {table.name: table for table in STORED_TABLES}
    name_mappings = {
        t.name: (t.external_name, external_names(t.fields)) for t in STORED_TABLES
    }
    name_mappings |= _EXTERNAL_VIEWS
    view_names = []
    for name in include or name_mappings:
        external_name, column_mapping = name_mappings[name]
        view_names.append(external_name if external else name)
        select_exprs = [
            f"`{col}` AS `{external_col if external else col}`"
            for col, external_col in column_mapping.items()
        ]
        if name in view_sql:
            query = f"SELECT {', '.join(select_exprs)} FROM ({view_sql[name]})"
            warehouse.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view_names[-1]} AS {query}"
            )
        else:
            register_temp_view(
                warehouse.read(tables[name]).selectExpr(*select_exprs), view_names[-1]
            )
    return view_names


def _build_table_sql(warehouse: Warehouse, table: Table) -> str:
    warehouse.additions(table).declare_schema()
    paths = (location.replace("`", "``") for location in warehouse.locations(table))
    return " UNION ALL ".join(
        f"SELECT {', '.join(table.casts)} FROM parquet.`{p}`" for p in paths
    )
