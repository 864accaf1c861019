"""Supplier settlement amounts, net of refunds and payments on hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.domain import XOF
from paytide.functions.numbers import sum_where
from paytide.functions.times import week_of
from paytide.operators.rows import union_by_name
from paytide.reports.anomalies import is_open
from paytide.reports.payments import filter_successful
from paytide.risk.patterns import double_charges
from paytide.schemas import TOTAL


def compute_supplier_settlement(
    payments: DataFrame, anomalies: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate each supplier's weekly XOF sales into three settlement categories.

    A likely double charge is ``to_refund``, any other payment with an open anomaly is ``on_hold``
    and the rest is ``payable``. Sales with an unknown supplier are grouped under a null supplier,
    so the three columns sum to the total of all successful XOF payments.
    """
    flagged = union_by_name(
        [
            double_charges(payments).select(
                "transaction_id", F.lit(True).alias("is_repeat")
            ),
            anomalies.filter(is_open()).select(
                "transaction_id", F.lit(False).alias("is_repeat")
            ),
        ]
    )
    flags_by_txn = flagged.groupBy("transaction_id").agg(
        F.max("is_repeat").alias("is_repeat")
    )

    is_repeat = F.col("is_repeat")
    conditions = {
        "to_refund": is_repeat,
        "on_hold": ~is_repeat,
        "payable": is_repeat.isNull(),
    }
    # Pre-aggregate by week and product so that best sellers do not skew the catalogue join.
    product_totals = (
        filter_successful(payments)
        .filter(F.col("currency") == XOF)
        .join(flags_by_txn, "transaction_id", "left")
        .groupBy(week_of("txn_ts").alias("week"), "product_id")
        .agg(
            F.count("*").alias("n_payments"),
            *(
                sum_where(cond, F.col("amount")).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )
    return (
        product_totals.join(
            products.select("product_id", "supplier"), "product_id", "left"
        )
        .groupBy("week", "supplier")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            *(F.sum(name).cast(TOTAL).alias(name) for name in conditions),
        )
    )
