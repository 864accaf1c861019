"""Fraud analytics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytide import trial
from paytide.risk import networks, patterns, profiles, settlement
from paytide.schemas import ANOMALIES, PAYMENT_REVIEWS, PAYMENTS, PRODUCTS
from paytide.sources.warehouse import read_table, read_tables


def client_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its client's recent payment frequency and spend."""
    return patterns.client_velocity(read_table(spark, data_dir, PAYMENTS))


def client_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amount is unusually large for the client."""
    return patterns.client_amount_outliers(read_table(spark, data_dir, PAYMENTS))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges for the same purchase within two minutes."""
    return patterns.double_charges(read_table(spark, data_dir, PAYMENTS))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed payment, report whether the client paid for the product within 30 minutes."""
    return patterns.failed_payment_recovery(read_table(spark, data_dir, PAYMENTS))


def client_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile per client: activity, spending, failures, phones and anomalies."""
    return profiles.client_risk_profile(
        *read_tables(spark, data_dir, PAYMENTS, ANOMALIES)
    )


def shared_phone_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of clients connected by shared phone numbers."""
    return networks.shared_phone_rings(
        *read_tables(spark, data_dir, PAYMENTS, ANOMALIES)
    )


def client_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from clients with open critical anomalies through shared phone numbers."""
    return networks.client_risk_spread(
        *read_tables(spark, data_dir, PAYMENTS, ANOMALIES)
    )


def supplier_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each supplier's weekly sales into amounts to refund, hold and pay out."""
    tables = read_tables(spark, data_dir, PAYMENTS, ANOMALIES, PRODUCTS)
    return settlement.compute_supplier_settlement(*tables)
