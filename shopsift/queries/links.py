"""Queries for link extraction from home and listing pages, and for link graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsift.operators import link_graph, links, listings
from shopsift.sources.selector_config import load_selectors
from shopsift.sources.tables import read_table, read_tables
from shopsift.sources.text_files import SELECTOR_FILE


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from all fetched pages, resolving targets to absolute URLs."""
    return links.extract_links(read_table(spark, data_dir, "fetched_pages"))


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the named category links from each fetched home page."""
    return links.category_links(read_table(spark, data_dir, "fetched_pages"))


def category_links_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category links of arbitrary web pages, by the built-in selectors unless the folder has a selectors.yaml."""
    selectors = load_selectors(spark, f"{data_dir}/{SELECTOR_FILE}")
    return links.extract_category_links_by_key(
        read_table(spark, data_dir, "pages"), "page_id", selectors
    )


def featured_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the featured products from each fetched home page."""
    return links.featured_products(read_table(spark, data_dir, "fetched_pages"))


def product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the deduplicated product URLs from each fetched listing page, preserving order."""
    return listings.product_links(read_table(spark, data_dir, "fetched_pages"))


def listing_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each fetched listing page has a next page, and that page's URL."""
    return listings.extract_listing_pagination(
        read_table(spark, data_dir, "fetched_pages")
    )


def category_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, advertised product count and breadcrumb from each fetched listing page."""
    return listings.extract_category_info(read_table(spark, data_dir, "fetched_pages"))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dead URLs that each shop's current pages still link to."""
    return links.find_broken_links(
        *read_tables(spark, data_dir, "fetched_pages", "crawl_logs")
    )


def discover_subcategories(
    spark: SparkSession, data_dir: str, max_level: int = 2
) -> DataFrame:
    """Derive each shop's category hierarchy from its pages, down to ``max_level``."""
    return link_graph.discover_subcategories(
        read_table(spark, data_dir, "fetched_pages"), max_level
    )


def frontier_expand(
    spark: SparkSession, data_dir: str, max_depth: int = 4
) -> DataFrame:
    """Return the URLs a breadth-first crawl reaches within ``max_depth`` hops of each shop's start URLs."""
    return link_graph.frontier_expand(
        *read_tables(spark, data_dir, "fetched_pages", "sites"), max_depth
    )


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of fetched URLs to prioritize a crawl with a limited budget."""
    return link_graph.compute_link_rank(read_table(spark, data_dir, "fetched_pages"))
