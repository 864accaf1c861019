"""Commands that initialize the warehouse and maintain the warehouse and data lake."""

from __future__ import annotations

from paytide.catalog import feed, history
from paytide.cli.options import Invocation, command
from paytide.exports import archive
from paytide.exports.payments import reconcile_days, export_all_days, repair_days
from paytide.plans import nightly
from paytide.plans.daily_export import run_daily_export
from paytide.plans.history_load import load_history
from paytide.plans.resolution import run_resolution
from paytide.plans.snapshot import copy_tables, take_snapshot
from paytide.reports.stats import refresh_daily_stats
from paytide.schemas import (
    ANOMALIES,
    PAYMENT_IMPORTS,
    PAYMENT_REVIEWS,
    PAYMENTS,
    RATE_IMPORTS,
    STORED_TABLES,
)
from paytide.sources.database import Database
from paytide.sources.warehouse import Warehouse


@command("--warehouse", "--seed")
def create_warehouse(job: Invocation) -> None:
    """Create a warehouse, either empty or initialized from seed tables."""
    Warehouse.create(job.spark, job.args.warehouse, job.args.seed)


@command("--day", "--catalog", "--warehouse", "--lake", "--now")
def daily_batch(job: Invocation) -> None:
    """Price and upsert a day's catalogue, recompute the day's statistics, and export both."""
    nightly.run_daily_batch(
        job.warehouse, job.lake, job.args.catalog, job.args.day, job.now
    )


@command("--inbox", "--warehouse")
def catalog_catch_up(job: Invocation) -> None:
    """Apply all catalogue files in an inbox, in date order."""
    nightly.catch_up_catalog(job.warehouse, feed.read_inbox(job.spark, job.args.inbox))


@command("--inbox", "--warehouse")
def catalog_history(job: Invocation) -> None:
    """Update the product version history from the files in an inbox."""
    parsed = feed.parse_lines(feed.read_inbox(job.spark, job.args.inbox))
    history.record_versions(job.warehouse, feed.filter_valid_records(parsed))


@command("--days", "--warehouse", "--now")
def daily_stats(job: Invocation) -> None:
    """Recompute daily statistics for the given days, or for the full history."""
    refresh_daily_stats(job.warehouse, job.now, job.args.days)


@command("--day", "--warehouse", "--lake")
def daily_export(job: Invocation) -> None:
    """Export a day's payments, anomaly report and statistics."""
    run_daily_export(job.warehouse, job.lake, job.args.day)


@command("--days", "--warehouse", "--lake")
def lake_backfill(job: Invocation) -> None:
    """Backfill payment exports for the given days, or for the full history."""
    export_all_days(job.lake, job.warehouse.read(PAYMENTS, job.args.days))


@command("--warehouse", "--lake", "--save")
def lake_audit(job: Invocation) -> None:
    """Report whether each day's exported payments still match the warehouse."""
    job.present(
        reconcile_days(job.lake, job.warehouse.read(PAYMENTS)).orderBy(
            "is_current", "day"
        )
    )


@command("--warehouse", "--lake", "--save")
def lake_reconcile(job: Invocation) -> None:
    """Count missing, extra and invalid records per day in externally written snapshots."""
    lines = archive.read_lines(job.lake)
    job.present(
        archive.reconcile_records(lines, job.warehouse.read(PAYMENTS)).orderBy("day")
    )


@command("--lake", "--output")
def lake_migrate(job: Invocation) -> None:
    """Migrate a lake's payment snapshots to one typed, deduplicated table partitioned by day."""
    archive.migrate(archive.read_lines(job.lake), job.args.output)


@command("--data", "--warehouse", "--output")
def resolve_anomalies(job: Invocation) -> None:
    """Write a new warehouse seed with alerts cleared by payment_reviews marked as resolved."""
    run_resolution(job.warehouse, job.input(PAYMENT_REVIEWS), job.args.output)
    copy_tables(job.warehouse, set(STORED_TABLES) - {ANOMALIES}, job.args.output)


@command("--warehouse", "--lake")
def lake_repair(job: Invocation) -> None:
    """Re-export and list the days whose payments have changed."""
    for day in repair_days(job.lake, job.warehouse.read(PAYMENTS)):
        print(day)


@command("--data", "--delivery", "--warehouse", "--now", "--save")
def history_load(job: Invocation) -> None:
    """Bulk-load the payment_imports and rate_imports tables. Each load is atomic."""
    imports = job.input(PAYMENT_IMPORTS), job.input(RATE_IMPORTS)
    job.present(load_history(job.warehouse, *imports, job.args.delivery, job.now))


@command("--jdbc-url", "--jdbc-options", "--output")
def database_snapshot(job: Invocation) -> None:
    """Snapshot the operational database into day-partitioned tables."""
    database = Database(job.spark, job.args.jdbc_url, options=job.args.jdbc_options)
    take_snapshot(database, job.args.output)


@command("--warehouse", "--output")
def compact(job: Invocation) -> None:
    """Compact a warehouse and its seed into day-partitioned tables to seed a new warehouse."""
    take_snapshot(job.warehouse, job.args.output)
