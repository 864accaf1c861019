"""Product version history (SCD Type 2) for point-in-time lookups of prices and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.catalog.merge import TRACKED_COLUMNS
from paytide.operators.rows import union_by_name
from paytide.schemas import PRODUCTS, Field, Table
from paytide.sources.warehouse import Warehouse

PRODUCT_VERSIONS = Table(
    "product_versions",
    (
        *PRODUCTS.pick("product_id"),
        Field("version_no", "int"),
        *PRODUCTS.pick(*TRACKED_COLUMNS),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
    ),
)


def extend_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """Add new product versions from valid records. Reapplying records is idempotent.

    ``history`` is a previous result, or the products table, whose rows have no ``valid_from``.
    New days must be added in date order. Only a product's last record of each day is used, so its
    window partition has at most one row per day.
    """
    state = F.struct(*TRACKED_COLUMNS)
    combined = union_by_name(
        [history, records.withColumnRenamed("feed_date", "valid_from")]
    )
    daily_states = combined.groupBy("product_id", "valid_from").agg(
        F.max_by(state, F.struct("line_id")).alias("state")
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    is_new = ~F.col("state").eqNullSafe(F.lag("state").over(product_window))
    return (
        daily_states.withColumn("is_new", is_new)
        .filter("is_new")
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version_no"),
            "state.*",
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
        )
    )


def record_versions(warehouse: Warehouse, records: DataFrame) -> None:
    """Update the stored history, seeding it from the products table on the first run."""
    history_table = warehouse.history(PRODUCT_VERSIONS)
    existing = (
        history_table.read() if history_table.versions() else warehouse.read(PRODUCTS)
    )
    history_table.replace(extend_history(existing, records))
