"""Catalog export queries. Each writes an export and returns the rows read back from its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsift.operators.catalog import CATEGORY_SORT_COLUMNS, get_latest_products
from shopsift.operators.sequences import with_row_number
from shopsift.plans import export, refresh
from shopsift.plans.catalog import PRODUCT_TABLES, create_temp_catalog
from shopsift.sources.scratch import scratch_path
from shopsift.sources.tables import read_table, table_path


def _export_and_read_products(
    spark: SparkSession,
    data_dir: str,
    file_format: str,
    limit: int = 0,
    category: str | None = None,
) -> DataFrame:
    catalog = create_temp_catalog(spark, data_dir, "categories", *PRODUCT_TABLES)
    return export.export_products(
        catalog, scratch_path(spark, "products"), file_format, limit, category
    ).read(spark)


def export_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all products as CSV, flattened with their category, specifications and images."""
    return _export_and_read_products(spark, data_dir, "csv").fillna("")


def export_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all products as nested JSON documents."""
    return _export_and_read_products(spark, data_dir, "json")


def export_products_filtered(
    spark: SparkSession, data_dir: str, category: str = "máy", limit: int = 20
) -> DataFrame:
    """Export as CSV the ``limit`` most recently crawled products whose category name matches; 0 means no limit."""
    exported_df = _export_and_read_products(spark, data_dir, "csv", limit, category)
    ranked_df = get_latest_products(
        exported_df, limit, crawled_at=col("crawled_at").cast("timestamp_ntz")
    )
    return ranked_df.select(
        *"id row_no name url category_name specifications image_urls crawled_at".split()
    ).fillna("")


def export_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all categories as CSV and JSON, and return the JSON rows numbered in export order."""
    catalog = create_temp_catalog(spark, data_dir, "categories")
    export.export_categories(catalog, scratch_path(spark, "categories"), "csv")
    exported_df = export.export_categories(
        catalog, scratch_path(spark, "categories"), "json"
    ).read(spark)
    return with_row_number(exported_df, [], CATEGORY_SORT_COLUMNS, "row_no")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scraped records, delete products whose pages no longer exist and return the replacement CSV export."""
    catalog = create_temp_catalog(spark, data_dir, "categories", *PRODUCT_TABLES)
    path = scratch_path(spark, "products")
    previous_export = export.export_products(catalog, path, overwrite=True)
    records_path = table_path(data_dir, "scraped_products")
    crawl_logs = read_table(spark, data_dir, "crawl_logs")
    current_export, _ = refresh.refresh_catalog(
        catalog, records_path, crawl_logs, path, overwrite=True
    )
    previous_export.edition.remove()
    return current_export.read(spark).fillna("")
