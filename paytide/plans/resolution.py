"""Resolve the alerts on payments that analysts have reviewed as non-fraudulent."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.operators.joins import join_lookup
from paytide.reports.anomalies import is_open
from paytide.risk.casework import verdicts
from paytide.runtime import materialize
from paytide.schemas import ANOMALIES, TIMESTAMP, Field
from paytide.sources import files
from paytide.sources.folders import make_table_writer
from paytide.sources.warehouse import Warehouse, read_table, table_path

RESOLVED_ANOMALIES = replace(
    ANOMALIES, fields=(*ANOMALIES.fields, Field("cleared_at", TIMESTAMP))
)


def resolve_anomalies(anomalies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Resolve open anomalies on non-fraudulent payments, setting ``cleared_at`` to the review time.

    An anomaly detected after the review stays open, since the analyst cannot have seen it.
    """
    non_fraud_verdicts = materialize(
        verdicts(reviews).filter(~F.col("is_fraud")).drop("is_fraud")
    )
    reviewed_at = F.col("reviewed_at")
    detected_at = F.col("detected_at")
    is_cleared = is_open() & (F.coalesce(detected_at, reviewed_at) <= reviewed_at)
    updates = {
        "resolved": F.when(is_cleared, True).otherwise(F.col("resolved")),
        "cleared_at": F.when(is_cleared, reviewed_at),
    }
    joined = join_lookup(anomalies, non_fraud_verdicts, ["transaction_id"])
    return joined.withColumns(updates).drop("reviewed_at")


def run_resolution(warehouse: Warehouse, reviews: DataFrame, output: str) -> DataFrame:
    """Apply the reviews to the anomaly log, write the result under ``output`` and return it.

    The warehouse is not modified, so the job is always safe to rerun.
    """
    files.claim_folder(warehouse.spark, output, "resolution", warehouse.seed)
    updated_anomalies = resolve_anomalies(warehouse.read(ANOMALIES), reviews)
    writer = make_table_writer(updated_anomalies, RESOLVED_ANOMALIES)
    writer.parquet(table_path(output, RESOLVED_ANOMALIES), mode="overwrite")
    return read_table(warehouse.spark, output, RESOLVED_ANOMALIES)
