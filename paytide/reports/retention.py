"""Weekly client retention by first-purchase cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.functions.times import week_of
from paytide.reports.payments import filter_known_clients, filter_successful
from paytide.schemas import TOTAL


def client_retention(payments: DataFrame) -> DataFrame:
    """Compute active clients, retention rate and total spend per cohort and week.

    Clients are assigned to cohorts by the week of their first successful payment. Payments are
    pre-aggregated to one row per client and week, regardless of the client's payment volume.
    """
    weekly_spend = (
        filter_successful(filter_known_clients(payments))
        .groupBy("client_id", week_of("txn_ts").alias("week"))
        .agg(F.sum("amount").alias("spent"))
    )
    cohorts = (
        weekly_spend.withColumn(
            "cohort", F.min("week").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort", "week")
        .agg(F.count("*").alias("n_clients"), F.sum("spent").cast(TOTAL).alias("spent"))
    )
    # Every client is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("n_clients").over(Window.partitionBy("cohort"))
    return cohorts.withColumn("retention", F.col("n_clients") / cohort_size)
