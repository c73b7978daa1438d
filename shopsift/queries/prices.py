"""Queries for prices and availability over time and across shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsift.operators import prices
from shopsift.sources.scratch import materialize, scratch_path, write_and_read_back
from shopsift.sources.tables import read_table, read_tables
from shopsift.sources.text_files import write_url_list


def price_changes(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Collapse the price history to one row per change with its validity period, and write it to ``table_path``."""
    path = table_path or scratch_path(spark, "price-changes")
    return write_and_read_back(
        prices.detect_price_changes(read_table(spark, data_dir, "price_history")), path
    )


def daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and median price per category and day."""
    return prices.compute_daily_category_prices(
        *read_tables(spark, data_dir, "price_history", "products")
    )


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices at least 10% below the product's minimum over the preceding 30 days."""
    return prices.detect_price_drops(read_table(spark, data_dir, "price_history"))


def cross_shop_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and cheapest offer for each product sold by multiple shops."""
    return prices.compare_cross_shop_offers(read_table(spark, data_dir, "products"))


def stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's periods of unchanged availability."""
    return prices.compute_availability_periods(
        read_table(spark, data_dir, "scraped_products")
    )


def recrawl_priority(
    spark: SparkSession, data_dir: str, budget: int = 1000, url_list: str | None = None
) -> DataFrame:
    """Return the products with the highest recrawl priority per host and write their URLs to ``url_list``."""
    top_products = materialize(
        prices.compute_recrawl_priority(
            *read_tables(spark, data_dir, "products", "price_history"), budget
        )
    )
    write_url_list(top_products, url_list or scratch_path(spark, "recrawl-urls"))
    return top_products.drop("url")
