"""The nightly batch job, and the catalogue backfill for missed runs."""

from __future__ import annotations

import logging
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paytide.catalog import feed, merge, pricing
from paytide.exports.catalog import export_feed
from paytide.exports.lake import Lake
from paytide.exports.stats import export_nightly_stats
from paytide.functions.times import timestamp
from paytide.reports.stats import refresh_daily_stats
from paytide.runtime import cached, run_concurrently
from paytide.schemas import DAILY_STATS, FX_RATES, PRODUCTS, Table
from paytide.sources.warehouse import Warehouse

_CATALOG_OUTCOMES = Table.of(
    "catalog_outcomes",
    feed_date="date",
    **dict.fromkeys(("n_inserted", "n_changed", "n_unchanged", "n_rejected"), "bigint"),
)

logger = logging.getLogger(__name__)


class CatalogOutcome(NamedTuple):
    """Result of a nightly catalogue merge: products inserted and updated, and records rejected."""

    rate: Decimal
    n_inserted: int
    n_updated: int
    n_rejected: int


def get_quarantine_folder(warehouse: Warehouse) -> str:
    """Return the warehouse path for rejected catalogue records."""
    return f"{warehouse.root}/catalog_quarantine"


def run_daily_batch(
    warehouse: Warehouse, lake: Lake, catalog_file: str, day: date, now: datetime
) -> CatalogOutcome:
    """Price and merge a day's catalogue file, recompute the day's statistics, and export both.

    A missing file fails the run before anything is written. The catalogue and statistics steps
    are independent and run concurrently.
    """
    lines = feed.read_file(warehouse.spark, catalog_file, day)

    def refresh_and_export_stats() -> None:
        refresh_daily_stats(warehouse, now, [day])
        export_nightly_stats(lake, warehouse.read(DAILY_STATS), [day])

    outcome, _ = run_concurrently(
        warehouse.spark,
        lambda: _apply_catalog_file(warehouse, lake, lines, day, now),
        refresh_and_export_stats,
    )
    logger.info(
        "Catalogue of %s at %s: %d inserted, %d updated, %d rejected", day, *outcome
    )
    return outcome


def catch_up_catalog(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge any number of daily files in one pass, as if each had been processed on schedule."""
    rate = pricing.get_pricing_rate(warehouse.read(FX_RATES))
    with cached(feed.parse_lines(lines)) as parsed:
        priced = pricing.with_usd_price(feed.filter_valid_records(parsed), rate)
        merged = merge.merge_records(
            warehouse.read(PRODUCTS), priced, merge.scheduled_run_time()
        )
        run_concurrently(
            warehouse.spark,
            lambda: feed.write_quarantine(parsed, get_quarantine_folder(warehouse)),
            lambda: warehouse.replace(PRODUCTS, merged),
        )


def _apply_catalog_file(
    warehouse: Warehouse, lake: Lake, lines: DataFrame, day: date, now: datetime
) -> CatalogOutcome:
    rate = pricing.get_pricing_rate(warehouse.read(FX_RATES))
    products = warehouse.read(PRODUCTS)
    with cached(feed.parse_lines(lines)) as parsed:
        priced = pricing.with_usd_price(feed.filter_valid_records(parsed), rate)
        merged = merge.merge_records(products, priced, timestamp(now))
        counts = _read_first_run_counts(warehouse, products, parsed, day)
        run_concurrently(
            warehouse.spark,
            lambda: feed.write_quarantine(
                parsed, get_quarantine_folder(warehouse), day
            ),
            lambda: warehouse.replace(PRODUCTS, merged),
            lambda: export_feed(lake, priced, day),
        )
    if counts is None:
        return CatalogOutcome(rate, 0, 0, 0)
    n_updated = counts.n_changed + counts.n_unchanged
    return CatalogOutcome(rate, counts.n_inserted, n_updated, counts.n_rejected)


def _read_first_run_counts(
    warehouse: Warehouse, products: DataFrame, parsed: DataFrame, day: date
) -> Row | None:
    """Return the merge counts from this file's first run, persisting them if not yet recorded.

    Recomputing them on a rerun would count the products it inserted as already existing.
    """
    (checksum,) = parsed.agg(
        F.sum(F.xxhash64("line_text").cast("decimal(20,0)"))
    ).first()
    outcomes = warehouse.additions(_CATALOG_OUTCOMES)
    batch_name = f"{day}-{checksum}"
    outcomes.append(merge.compute_merge_counts(products, parsed), batch_name)
    return outcomes.read_batch(batch_name).first()
