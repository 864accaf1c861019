"""Predefined catalogue queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytide import trial
from paytide.catalog import feed, history, merge
from paytide.runtime import new_scratch_path
from paytide.schemas import CATALOG_LINES, PRODUCTS
from paytide.sources.warehouse import read_table


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue lines as daily CSV files and read back the valid records."""
    scratch_dir = new_scratch_path(spark, "catalog")
    feed.write_inbox_files(
        read_table(spark, data_dir, CATALOG_LINES), f"{scratch_dir}/inbox"
    )
    parsed = feed.parse_lines(feed.read_inbox(spark, f"{scratch_dir}/inbox"))
    feed.write_quarantine(parsed, f"{scratch_dir}/quarantine")
    return feed.filter_valid_records(parsed).drop("line_id")


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid catalogue records with their rejection reasons."""
    scratch_dir = new_scratch_path(spark, "catalog-quarantine")
    feed.write_quarantine(_read_parsed_lines(spark, data_dir), scratch_dir)
    rejected = spark.read.schema(f"{CATALOG_LINES.ddl}, reason string").parquet(
        scratch_dir
    )
    return rejected.select("line_id", "feed_date", "reason", "line_text")


def catalog_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, changed, unchanged and absent products and rejected records per day."""
    return merge.compute_merge_counts(
        read_table(spark, data_dir, PRODUCTS), _read_parsed_lines(spark, data_dir)
    )


def catalog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions with their effective date ranges."""
    warehouse = trial.create_scratch_warehouse(spark, data_dir)
    history.record_versions(
        warehouse, feed.filter_valid_records(_read_parsed_lines(spark, data_dir))
    )
    return warehouse.read(history.PRODUCT_VERSIONS)


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_lines(read_table(spark, data_dir, CATALOG_LINES))
