"""Product catalog and sales reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.functions.numbers import exact_mean, zero_if_null
from paytide.functions.times import day_of
from paytide.operators.joins import join_lookup
from paytide.operators.sequences import with_row_numbers
from paytide.reports.payments import filter_successful
from paytide.schemas import TOTAL


def category_summary(products: DataFrame) -> DataFrame:
    """Return product count, mean price and total stock per category, highest mean price first."""
    by_category = products.filter(F.col("category").isNotNull()).groupBy("category")
    summary = by_category.agg(
        F.count("*").alias("n_products"),
        F.bround(exact_mean("price_xof")).cast("decimal(15,0)").alias("mean_price_xof"),
        zero_if_null(F.sum("stock")).alias("total_stock"),
    )
    return summary.orderBy(F.desc("mean_price_xof"), "category")


def catalog_listing(products: DataFrame) -> DataFrame:
    """Return the full catalog with row numbers, ordered by category and descending price."""
    output_cols = [
        "product_id",
        "name",
        "category",
        "price_xof",
        "price_usd",
        "stock",
        "supplier",
    ]
    sort_keys = [F.asc_nulls_last("category"), F.desc("price_xof"), "product_id"]
    return with_row_numbers(products.select(*output_cols), sort_keys).select(
        "row_no", *output_cols
    )


def priced_products_preview(products: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` products with XOF and USD prices, to spot-check the nightly batch."""
    prices = products.select("product_id", "name", "price_xof", "price_usd")
    return prices.orderBy("product_id").limit(n)


def compute_category_daily_revenue(
    payments: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute daily sales and trailing seven-day revenue per category.

    Unknown products are grouped under a null category.
    """
    sales = filter_successful(payments).select(
        "product_id", "client_id", "amount", "txn_ts"
    )
    daily = (
        join_lookup(sales, products.select("product_id", "category"), ["product_id"])
        .groupBy(day_of("txn_ts").alias("day"), "category")
        .agg(
            F.count("*").alias("n_payments"),
            F.count_distinct("client_id").alias("n_clients"),
            F.sum("amount").alias("revenue"),
        )
    )
    window_7d = (
        Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily.withColumn("revenue_7d", F.sum("revenue").over(window_7d).cast(TOTAL))


def top_products_by_category(
    payments: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue in each category.

    Spark applies the rank limit within each task before the shuffle.
    """
    product_revenue = (
        filter_successful(payments)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_payments"), F.sum("amount").alias("revenue"))
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        product_revenue.join(
            products.filter(F.col("category").isNotNull()), "product_id"
        )
        .withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= n)
        .select(
            "category",
            "row_no",
            "product_id",
            "name",
            "supplier",
            "n_payments",
            "revenue",
        )
    )


def compute_stock_cover(
    products: DataFrame, payments: DataFrame, day: date, lookback_days: int = 30
) -> DataFrame:
    """Compute days of stock cover per product from sales in the ``lookback_days`` up to ``day``."""
    is_recent = day_of("txn_ts").between(day - timedelta(days=lookback_days - 1), day)
    sales = (
        filter_successful(payments)
        .groupBy("product_id")
        .agg(
            F.count_if(is_recent).alias("n_sold"), F.max("txn_ts").alias("last_sold_at")
        )
    )
    stock_on_hand = (
        F.when(F.col("stock") < 0, 0).otherwise(F.col("stock")).cast("double")
    )
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "supplier",
        "stock",
        zero_if_null("n_sold").alias("n_sold"),
        "last_sold_at",
        F.try_divide(stock_on_hand * lookback_days, "n_sold").alias("days_of_cover"),
    )


def find_unknown_products(
    payments: DataFrame, products: DataFrame, feed_records: DataFrame
) -> DataFrame:
    """Find product IDs that appear in payments but are missing from the catalog.

    ``first_feed_date`` is the date of the earliest pending feed file containing the product.
    """
    payment_totals = (
        payments.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_payments"),
            F.sum("amount").alias("total_amount"),
            F.min("txn_ts").alias("first_txn_ts"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
    )
    first_feed_dates = feed_records.groupBy("product_id").agg(
        F.min("feed_date").alias("first_feed_date")
    )
    return payment_totals.join(products, "product_id", "left_anti").join(
        first_feed_dates, "product_id", "left"
    )
