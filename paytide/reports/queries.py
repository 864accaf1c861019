"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from paytide import trial
from paytide.catalog import feed
from paytide.reports import (
    anomalies,
    distributions,
    outages,
    payments,
    products,
    rates,
    retention,
    stats,
    views,
)
from paytide.schemas import (
    ANOMALIES,
    CATALOG_LINES,
    DAILY_STATS,
    FX_RATES,
    PAYMENTS,
    PRODUCTS,
)
from paytide.sources.warehouse import read_table, read_tables


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time payment totals, with counts by status and method."""
    return payments.global_stats(read_table(spark, data_dir, PAYMENTS))


def day_kpis(
    spark: SparkSession, data_dir: str, day: date = trial.BUSINESS_DAY
) -> DataFrame:
    """Return the KPIs for one day."""
    return payments.day_kpis(
        *read_tables(spark, data_dir, PAYMENTS, ANOMALIES, days=[day]), day
    )


def daily_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful payments by day and method and register a temp view of the same name."""
    report = payments.daily_by_method(read_table(spark, data_dir, PAYMENTS))
    return views.register_temp_view(report, views.DAILY_BY_METHOD)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and total of successful payments."""
    return payments.daily_trend(read_table(spark, data_dir, PAYMENTS))


def method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total and share of successful payments per method."""
    return payments.method_breakdown(read_table(spark, data_dir, PAYMENTS))


def country_method_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, failures and flagged payments by country and method, with subtotals."""
    return payments.rollup_by_country_and_method(
        *read_tables(spark, data_dir, PAYMENTS, ANOMALIES)
    )


def method_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive hours in which most of a method's payments failed."""
    return outages.detect_method_outages(read_table(spark, data_dir, PAYMENTS))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly client retention by first-purchase cohort."""
    return retention.client_retention(read_table(spark, data_dir, PAYMENTS))


def recent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent payments."""
    return payments.recent_payments(read_table(spark, data_dir, PAYMENTS))


def last_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested payments."""
    return payments.last_ingested(read_table(spark, data_dir, PAYMENTS))


def active_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open anomalies with the payer's phone and register a temp view of the same name."""
    report = anomalies.active_anomalies(
        *read_tables(spark, data_dir, ANOMALIES, PAYMENTS)
    )
    return views.register_temp_view(report, views.ACTIVE_ANOMALIES)


def active_anomalies_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent open anomalies with the payer's phone number."""
    return anomalies.active_anomalies_preview(
        *read_tables(spark, data_dir, ANOMALIES, PAYMENTS)
    )


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently detected anomalies."""
    return anomalies.recent_anomalies(read_table(spark, data_dir, ANOMALIES))


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly counts by type and severity."""
    return anomalies.anomaly_breakdown(read_table(spark, data_dir, ANOMALIES))


def day_anomaly_counts(
    spark: SparkSession, data_dir: str, day: date = trial.BUSINESS_DAY
) -> DataFrame:
    """Return one day's anomaly counts by type and by severity."""
    return anomalies.count_anomalies_for_day(
        read_table(spark, data_dir, ANOMALIES, [day]), day
    )


def anomaly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly counts per type, pivoted by severity."""
    return anomalies.anomaly_pivot(read_table(spark, data_dir, ANOMALIES))


def latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest XOF to USD rate, as used for pricing."""
    return rates.get_latest_rate(read_table(spark, data_dir, FX_RATES))


def recent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent quotes."""
    return rates.recent_rates(read_table(spark, data_dir, FX_RATES))


def daily_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rate per day."""
    return rates.daily_mean_rate(read_table(spark, data_dir, FX_RATES))


def last_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rate for each of the last five days with quotes."""
    return rates.last_daily_rates(read_table(spark, data_dir, FX_RATES))


def rate_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily open, high, low and close per currency pair."""
    return rates.compute_daily_candles(read_table(spark, data_dir, FX_RATES))


def suspect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that deviate more than 20% from their pair's daily median."""
    return rates.find_suspect_quotes(read_table(spark, data_dir, FX_RATES))


def rate_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of over an hour in the XOF to USD feed, with payment totals for each gap."""
    return rates.find_rate_feed_gaps(*read_tables(spark, data_dir, FX_RATES, PAYMENTS))


def payments_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, converting XOF amounts to USD at the rate as of transaction time."""
    return rates.payments_in_usd(*read_tables(spark, data_dir, PAYMENTS, FX_RATES))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, mean price and total stock by category."""
    return products.category_summary(read_table(spark, data_dir, PRODUCTS))


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog with row numbers, ordered by category and descending price."""
    return products.catalog_listing(read_table(spark, data_dir, PRODUCTS))


def priced_products_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five stored products with their XOF and USD prices."""
    return products.priced_products_preview(read_table(spark, data_dir, PRODUCTS))


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing seven-day revenue by category."""
    return products.compute_category_daily_revenue(
        *read_tables(spark, data_dir, PAYMENTS, PRODUCTS)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return products.top_products_by_category(
        *read_tables(spark, data_dir, PAYMENTS, PRODUCTS)
    )


def stock_cover(
    spark: SparkSession, data_dir: str, day: date = trial.BUSINESS_DAY
) -> DataFrame:
    """Return days of stock cover per product, based on the last 30 days of sales."""
    return products.compute_stock_cover(
        *read_tables(spark, data_dir, PRODUCTS, PAYMENTS), day
    )


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear in payments but are missing from the catalog."""
    feed_records = feed.filter_valid_records(
        feed.parse_lines(read_table(spark, data_dir, CATALOG_LINES))
    )
    return products.find_unknown_products(
        *read_tables(spark, data_dir, PAYMENTS, PRODUCTS), feed_records
    )


def stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent rows of the statistics table."""
    return stats.stats_history(read_table(spark, data_dir, DAILY_STATS))


def stale_stats_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored statistics against their source tables."""
    return stats.audit_stale_stats(
        *read_tables(spark, data_dir, DAILY_STATS, PAYMENTS, ANOMALIES)
    )


def daily_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    day: date = trial.BUSINESS_DAY,
    now: datetime = trial.RUN_TIME,
) -> DataFrame:
    """Upsert one day's statistics in a scratch warehouse and return the updated table."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    stats.refresh_daily_stats(warehouse, now, [day])
    return warehouse.read(DAILY_STATS)


def daily_stats_backfill(
    spark: SparkSession, data_dir: str, now: datetime = trial.RUN_TIME
) -> DataFrame:
    """Backfill all daily statistics in a scratch warehouse and return the updated table."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    stats.refresh_daily_stats(warehouse, now)
    return warehouse.read(DAILY_STATS)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the four ingested tables."""
    tables = (PAYMENTS, PRODUCTS, FX_RATES, ANOMALIES)
    return stats.table_counts(
        {table.name: read_table(spark, data_dir, table) for table in tables}
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active client counts."""
    return distributions.estimate_active_clients(read_table(spark, data_dir, PAYMENTS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by country and method."""
    return distributions.estimate_amount_quantiles(
        read_table(spark, data_dir, PAYMENTS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingestion delay of each day's payments."""
    return distributions.profile_late_arrivals(read_table(spark, data_dir, PAYMENTS))
