"""Process client data erasure ("right to be forgotten") requests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.functions.numbers import zero_if_null
from paytide.operators.joins import join_lookup
from paytide.operators.rows import union_by_name
from paytide.runtime import materialize, run_concurrently
from paytide.schemas import (
    ANOMALIES,
    ERASURE_REQUESTS,
    PAYMENT_MESSAGES,
    PAYMENT_REVIEWS,
    PAYMENTS,
    TIMESTAMP,
    Table,
)
from paytide.sources import files
from paytide.sources.warehouse import Warehouse, read_table, table_path

RECEIPTS = Table.of(
    "erasure_receipts",
    client_id="string",
    n_requests="bigint",
    first_requested_at=TIMESTAMP,
    n_payments="bigint",
    n_anomalies="bigint",
    n_reviews="bigint",
    n_messages="bigint",
)


class ErasureError(RuntimeError):
    """An output table still contains rows to be erased, or has an unexpected row count."""


@dataclass(frozen=True)
class ErasureKeys:
    """A lookup table that maps each key value to be erased to its client id (``owner``)."""

    key: str
    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> ErasureKeys:
        """Build the lookup from a DataFrame that has a ``client_id`` and is unique on ``key``."""
        return cls(key, df.select(key, F.col("client_id").alias("owner")), df.count())

    def renamed(self, key: str) -> ErasureKeys:
        """Return a copy with the join key renamed to match another table's column."""
        return ErasureKeys(key, self.table.withColumnRenamed(self.key, key), self.size)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``owner`` column, which is null for rows to retain."""
        return join_lookup(df, self.table, [self.key], table_rows=self.size)


def erase_clients(source: Warehouse, input_dir: str, output: str) -> DataFrame:
    """Write the four PII tables without the requesting clients and return a receipt per client.

    Removes their payments, the anomalies and reviews of those payments, and the messages keyed
    by their client ids. Requests, reviews and messages are read from ``input_dir``.

    The sources are not modified, so an interrupted run is safe to retry. Receipts are written
    last, once every table has been verified; the caller must then retire the sources.
    """
    spark = source.spark
    files.claim_folder(spark, output, "erasure", source.seed, input_dir)
    read_stored = source.read
    read_input = partial(read_table, spark, input_dir)
    requests_by_client = materialize(
        read_input(ERASURE_REQUESTS)
        .dropna(subset=["client_id"])
        .groupBy("client_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    client_keys = ErasureKeys.of(requests_by_client, "client_id")
    payments_to_erase = client_keys.mark(read_stored(PAYMENTS)).dropna(subset=["owner"])
    payments_to_erase = materialize(
        payments_to_erase.select("transaction_id", "client_id")
    )
    transaction_keys = ErasureKeys.of(payments_to_erase, "transaction_id")

    jobs = {
        "n_payments": partial(_erase_table, read_stored, PAYMENTS, client_keys, output),
        "n_anomalies": partial(
            _erase_table, read_stored, ANOMALIES, transaction_keys, output
        ),
        "n_reviews": partial(
            _erase_table, read_input, PAYMENT_REVIEWS, transaction_keys, output
        ),
        "n_messages": partial(
            _erase_table,
            read_input,
            PAYMENT_MESSAGES,
            client_keys.renamed("msg_key"),
            output,
        ),
    }
    counts_by_job = zip(jobs, run_concurrently(spark, *jobs.values()), strict=True)
    deletion_counts = (
        union_by_name(counts.toDF("client_id", name) for name, counts in counts_by_job)
        .groupBy("client_id")
        .agg(*(F.sum(name).alias(name) for name in jobs))
    )
    receipts = requests_by_client.join(deletion_counts, "client_id", "left").fillna(
        0, list(jobs)
    )
    receipts.write.parquet(table_path(output, RECEIPTS), mode="overwrite")
    return read_table(spark, output, RECEIPTS)


def verify_erasure(written: DataFrame, owners: ErasureKeys, n_expected: int) -> None:
    """Check that a table has ``n_expected`` rows and that none of them matches an erasure key."""
    n_written, n_unerased = (
        owners.mark(written).agg(F.count("*"), F.count("owner")).first()
    )
    if n_unerased or n_written != n_expected:
        raise ErasureError(
            f"{n_written} rows written, {n_expected} expected; {n_unerased} had to go"
        )


def _erase_table(
    read: Callable[[Table], DataFrame], table: Table, owners: ErasureKeys, output: str
) -> DataFrame:
    """Write the table without the rows to erase, verify it, and return row counts per owner."""
    marked = owners.mark(read(table))
    is_retained = F.col("owner").isNull()
    retained = marked.filter(is_retained).select(*table.columns)
    retained.write.parquet(table_path(output, table), mode="overwrite")
    counts_by_owner = materialize(marked.groupBy("owner").count())
    (n_retained,) = (
        counts_by_owner.filter(is_retained).agg(zero_if_null(F.sum("count"))).first()
    )
    verify_erasure(read_table(retained.sparkSession, output, table), owners, n_retained)
    return counts_by_owner
