"""Client-level risk profile aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.domain import FAILED, SUCCESS
from paytide.functions.numbers import sum_where
from paytide.reports.anomalies import with_anomaly_counts
from paytide.reports.payments import filter_known_clients
from paytide.schemas import TOTAL


def client_risk_profile(payments: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Aggregate activity, spending, failures, phones, countries and anomalies per client.

    Grouping sets aggregate payments by client and method, phone or country in a single pass.
    Totals come from the method rows, since method is never null. The phone and country rows
    provide only distinct counts.
    """
    dimensions = ["method", "phone", "country"]
    status = F.col("status")
    dimension_stats = (
        with_anomaly_counts(filter_known_clients(payments), anomalies)
        .groupingSets(
            [["client_id", dim] for dim in dimensions], "client_id", *dimensions
        )
        .agg(
            F.count("*").alias("n_payments"),
            F.min("txn_ts").alias("first_txn_ts"),
            F.max("txn_ts").alias("last_txn_ts"),
            sum_where(status == SUCCESS, F.col("amount")).alias("spent"),
            F.count_if(status == FAILED).alias("n_failed"),
            F.sum("n_anomalies").alias("n_anomalies"),
            F.sum("n_open").alias("n_open"),
        )
    )
    is_method_row = F.col("method").isNotNull()

    def sum_method_rows(col_name: str) -> Column:
        return sum_where(is_method_row, F.col(col_name)).alias(col_name)

    method_sort_key = F.when(is_method_row, F.struct(-F.col("n_payments"), "method"))
    return dimension_stats.groupBy("client_id").agg(
        sum_method_rows("n_payments"),
        F.min("first_txn_ts").alias("first_txn_ts"),
        F.max("last_txn_ts").alias("last_txn_ts"),
        F.count("phone").alias("n_phones"),
        F.count("country").alias("n_countries"),
        F.min(method_sort_key)["method"].alias("main_method"),
        sum_method_rows("spent").cast(TOTAL).alias("spent"),
        sum_method_rows("n_failed"),
        sum_method_rows("n_anomalies"),
        sum_method_rows("n_open"),
    )
