"""Upsert daily feeds into the products table and compute per-day merge counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.catalog.feed import is_valid_record
from paytide.functions.numbers import zero_if_null
from paytide.operators.rows import union_by_name, upsert
from paytide.schemas import PRODUCTS, TIMESTAMP

# Columns compared to detect whether a product has changed.
TRACKED_COLUMNS = ("name", "category", "price_xof", "stock", "supplier")


def scheduled_run_time() -> Column:
    """Return the scheduled load time of a record's file: 02:00 on the day after ``feed_date``."""
    return F.col("feed_date").cast(TIMESTAMP) + timedelta(days=1, hours=2)


def merge_records(
    products: DataFrame, priced_records: DataFrame, updated_at: Column
) -> DataFrame:
    """Upsert one or more days of priced records into ``products``, in file order.

    Each product takes its values from its latest record. Existing products keep their ``added_on``;
    new ones take it from their first record. Uses one aggregation and one join for any date range.
    """
    sort_key = F.struct("feed_date", "line_id")
    values = F.struct(*TRACKED_COLUMNS, "price_usd", updated_at.alias("updated_at"))
    changes = priced_records.groupBy("product_id").agg(
        F.max_by(values, sort_key).alias("last"),
        F.min_by("added_on", sort_key).alias("added_on"),
    )
    incoming = changes.select("product_id", "last.*", "added_on")
    return upsert(products, incoming, PRODUCTS.key, keep=["added_on"])


def compute_merge_counts(products: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compute each day's merge counts relative to ``products`` with all prior days applied.

    ``n_records`` and ``n_rejected`` count records; the other four columns count products.
    """
    state = F.struct(*TRACKED_COLUMNS)
    valid_id = F.when(is_valid_record(), F.col("product_id")).alias("product_id")
    daily_states = parsed.groupBy("feed_date", valid_id).agg(
        F.count_if("is_record").alias("n_records"),
        F.count("reason").alias("n_rejected"),
        F.max_by(F.when(is_valid_record(), state), "line_id").alias("state"),
    )
    # Existing products count as inserts with a null feed_date, which sorts before all other dates.
    states = union_by_name(
        [daily_states, products.select("product_id", state.alias("state"))]
    )
    lagged_state = F.lag("state").over(
        Window.partitionBy("product_id").orderBy("feed_date")
    )
    current_state = F.col("state")
    previous_state = F.col("before")
    counts = (
        states.withColumn("before", lagged_state)
        .groupBy("feed_date")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_rejected").alias("n_rejected"),
            F.count_if(current_state.isNotNull() & previous_state.isNull()).alias(
                "n_inserted"
            ),
            F.count_if(current_state != previous_state).alias("n_changed"),
            F.count_if(current_state == previous_state).alias("n_unchanged"),
        )
    )
    prior_days_window = Window.orderBy("feed_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_existing = zero_if_null(F.sum("n_inserted").over(prior_days_window))
    counts = counts.withColumn(
        "n_absent", n_existing - F.col("n_changed") - F.col("n_unchanged")
    )
    return counts.filter(F.col("feed_date").isNotNull())
