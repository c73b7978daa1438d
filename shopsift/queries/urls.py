"""Queries for URL normalization, classification and crawl filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsift.functions import urls
from shopsift.operators import links, logs, robots, sketches
from shopsift.sources.scope_config import read_scopes
from shopsift.sources.scratch import scratch_path, write_and_read_back
from shopsift.sources.tables import read_table, read_tables


def _read_requested_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_logs").select("url").distinct()


def normalize_urls(
    spark: SparkSession, data_dir: str, base: str = urls.DEFAULT_BASE_URL
) -> DataFrame:
    """Return each requested URL with its normalized form and request count."""
    request_counts = logs.count_requests_per_url(
        read_table(spark, data_dir, "crawl_logs")
    )
    return request_counts.select(
        "url", urls.normalize(col("url"), base).alias("normalized_url"), "requests"
    )


def tracking_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs and requests that contain each tracking parameter, per host."""
    return logs.compute_tracking_key_usage(read_table(spark, data_dir, "crawl_logs"))


def clean_url_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested URL with its host, slug and decoded, normalized path."""
    url_components = {
        "host": urls.host("url"),
        "slug": urls.extract_slug("url"),
        "clean_path": urls.clean_path("url"),
    }
    return _read_requested_urls(spark, data_dir).withColumns(url_components)


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each requested URL looks like a category, a listed product or a featured product."""
    type_flags = {
        "is_category": urls.is_category("url"),
        "is_product": urls.is_product("url"),
        "is_featured": urls.is_featured("url"),
    }
    return _read_requested_urls(spark, data_dir).withColumns(type_flags)


def start_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start URLs for each shop's crawl."""
    return links.get_start_urls(read_table(spark, data_dir, "sites"))


def admit_urls(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = urls.EXCLUDE_PATTERNS,
    scope_folder: str | None = None,
) -> DataFrame:
    """Check each linked URL against the shop's crawl scope, using the shop's config in ``scope_folder`` if present."""
    include, exclude = (
        [patterns] if isinstance(patterns, str) else patterns
        for patterns in (include, exclude)
    )
    scopes = read_scopes(spark, scope_folder) if scope_folder else None
    return links.check_url_scope(
        *read_tables(spark, data_dir, "fetched_pages", "sites"),
        include,
        exclude,
        scopes,
    )


def robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the robots.txt rules and crawl delay that apply to each shop's configured user agent."""
    shops = robots.with_robots(*read_tables(spark, data_dir, "sites", "robots_files"))
    return shops.select("site_id", "loaded", "crawl_delay", "rules")


def robots_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fetched URL is allowed by its shop's robots.txt."""
    return robots.apply_robots_rules(
        *read_tables(spark, data_dir, "fetched_pages", "sites", "robots_files")
    )


def approx_visited_filter(
    spark: SparkSession, data_dir: str, filter_path: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored product URLs, then read it back and probe it with the requested URLs."""
    products, requests = read_tables(spark, data_dir, "products", "crawl_logs")
    bloom_filter = write_and_read_back(
        sketches.build_url_bloom_filter(products),
        filter_path or scratch_path(spark, "url-filter"),
    )
    return sketches.probe_url_bloom_filter(requests, bloom_filter)
