"""Bulk backfill of historical payments and rates. Anomaly detection is skipped for these rows.

A *load* is the set of rows for one target table that share a ``load_id``. Loads are atomic: a
single schema violation or duplicate payment id rejects the entire load.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.functions.fields import (
    first_failure_reason,
    exceeds_max_length,
    has_null_required_field,
)
from paytide.functions.times import timestamp
from paytide.operators.joins import join_lookup, filter_by_keys
from paytide.operators.rows import union_by_name
from paytide.runtime import materialize, run_concurrently
from paytide.schemas import (
    FX_RATES,
    PAYMENT_IMPORTS,
    PAYMENTS,
    RATE_IMPORTS,
    Field,
    Table,
)
from paytide.sources.warehouse import BULK_LOAD_PREFIX, Warehouse

_REJECT_REASON_FIELDS = (Field("fault", "string"), Field("conflict", "string"))
PAYMENT_REJECTS = Table(
    "payment_import_offenders", PAYMENT_IMPORTS.fields + _REJECT_REASON_FIELDS
)
RATE_REJECTS = Table(
    "rate_import_offenders", RATE_IMPORTS.fields + _REJECT_REASON_FIELDS
)


class _LoadTarget(NamedTuple):
    table: Table
    number: str
    offenders: Table

    def stored_number(self) -> Column:
        """Cast the amount or rate to the target column type, returning null if the cast fails."""
        return F.col(self.number).try_cast(self.table.types[self.number])


_PAYMENT_TARGET = _LoadTarget(PAYMENTS, "amount", PAYMENT_REJECTS)
_RATE_TARGET = _LoadTarget(FX_RATES, "rate", RATE_REJECTS)


def load_history(
    warehouse: Warehouse,
    payments: DataFrame,
    rates: DataFrame,
    import_id: str,
    now: datetime,
) -> DataFrame:
    """Append valid loads, quarantine invalid rows, and return a report with one row per load.

    ``import_id`` identifies this set of loads. Rerunning with the same id is idempotent: it
    appends nothing and returns the same report.
    """
    batch_name = BULK_LOAD_PREFIX + import_id

    def load_payments() -> DataFrame:
        # A rerun sees its own rows as conflicts, but reuses the rejects written before those rows.
        checked = _with_conflicts(payments, warehouse.read(PAYMENTS))
        failed_loads = _quarantine_invalid_rows(
            warehouse, checked, _PAYMENT_TARGET, batch_name
        )
        timestamped = payments.withColumn("created_at", timestamp(now))
        return _append_valid_loads(
            warehouse, timestamped, failed_loads, _PAYMENT_TARGET, batch_name
        )

    def load_rates() -> DataFrame:
        checked = rates.withColumn("conflict", F.lit(None).cast("string"))
        failed_loads = _quarantine_invalid_rows(
            warehouse, checked, _RATE_TARGET, batch_name
        )
        return _append_valid_loads(
            warehouse, rates, failed_loads, _RATE_TARGET, batch_name
        )

    return union_by_name(run_concurrently(warehouse.spark, load_payments, load_rates))


def _with_conflicts(imports: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``conflict``: the duplicate key reason, or null. The lowest ``load_id`` has priority."""
    key_columns = list(PAYMENTS.key)
    import_keys = imports.select(*key_columns, "load_id").dropna(subset=key_columns)
    # Existing payments get a null load_id, which sorts first and so takes priority over any load.
    all_keys = union_by_name(
        [
            import_keys,
            filter_by_keys(existing.select(*key_columns), import_keys, key_columns),
        ]
    )
    duplicate_keys = (
        all_keys.groupBy(*key_columns, "load_id")
        .agg(F.count("*").alias("n"))
        .groupBy(*key_columns)
        .agg(F.min(F.struct("load_id", "n")).alias("claim"), F.sum("n").alias("n"))
        .filter(F.col("n") > 1)
    )
    first_load = F.col("claim")
    conflict_reason = first_failure_reason(
        already_stored=first_load.isNotNull() & first_load["load_id"].isNull(),
        in_earlier_load=first_load["load_id"] < F.col("load_id"),
        repeated_in_load=first_load["n"] > 1,
    )
    joined = join_lookup(imports, materialize(duplicate_keys.drop("n")), key_columns)
    return joined.withColumn("conflict", conflict_reason).drop("claim")


def _quarantine_invalid_rows(
    warehouse: Warehouse, checked: DataFrame, target: _LoadTarget, batch_name: str
) -> DataFrame:
    """Write invalid rows with their reject reasons and return error counts per failed load."""
    validation_error = first_failure_reason(
        missing_field=has_null_required_field(target.table.fields),
        bad_number=target.stored_number().isNull(),
        too_long=exceeds_max_length(target.table.fields),
    )
    invalid_rows = checked.withColumn("fault", validation_error).dropna(
        how="all", subset=["fault", "conflict"]
    )
    warehouse.append(target.offenders, invalid_rows, batch_name)
    by_load = (
        warehouse.additions(target.offenders).read_batch(batch_name).groupBy("load_id")
    )
    return by_load.agg(
        F.count("fault").alias("n_bad"), F.count("conflict").alias("n_conflicts")
    )


def _append_valid_loads(
    warehouse: Warehouse,
    df: DataFrame,
    failed_loads: DataFrame,
    target: _LoadTarget,
    batch_name: str,
) -> DataFrame:
    """Append the loads that passed validation and return a report covering all loads."""
    typed = df.withColumn(target.number, target.stored_number())
    warehouse.append(
        target.table,
        join_lookup(typed, failed_loads, ["load_id"], "left_anti"),
        batch_name,
    )

    load_totals = typed.groupBy("load_id").agg(
        F.count("*").alias("n_rows"), F.sum(target.number).alias("total")
    )
    is_loaded = F.col("n_bad").isNull()
    report = load_totals.join(failed_loads, "load_id", "left").select(
        F.lit(target.table.name).alias("target"),
        "load_id",
        "n_rows",
        "n_bad",
        "n_conflicts",
        is_loaded.alias("loaded"),
        F.when(is_loaded, F.col("total"))
        .otherwise(0)
        .cast("decimal(30,6)")
        .alias("loaded_total"),
    )
    return report.fillna(0, ["n_bad", "n_conflicts"])
