"""Export the daily catalogue feeds (not the merged table) as CSV with USD prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.catalog.feed import FEED_FIELDS
from paytide.exports.lake import Dataset, Lake
from paytide.schemas import PRODUCTS

PRICED_FEEDS = Dataset(
    "batch", "csv", FEED_FIELDS + PRODUCTS.pick("price_usd"), part="catalogue"
)


def export_feed(lake: Lake, priced_df: DataFrame, day: date) -> None:
    """Export one day's priced records in file order. Empty input writes a header-only file."""
    lake.replace_day(PRICED_FEEDS, priced_df.orderBy("line_id"), day)


def export_all_feeds(lake: Lake, priced_df: DataFrame) -> None:
    """Export priced records partitioned by feed date, in file order."""
    lake.replace_days(PRICED_FEEDS, priced_df, F.col("feed_date"), ["line_id"])
