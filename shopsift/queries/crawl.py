"""Queries for crawl traversal and end-to-end crawls into a temporary catalog."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, size, when

from shopsift.operators import audits, crawl
from shopsift.operators.catalog import with_child_counts
from shopsift.plans.catalog import PRODUCT_TABLES, create_temp_catalog
from shopsift.plans.crawl import APPLIED, FOUND_CATEGORIES, Crawler, Pacing, resume
from shopsift.sources.scratch import materialize
from shopsift.sources.store import Store
from shopsift.sources.tables import read_table, read_tables


def _policy(spark: SparkSession, data_dir: str) -> crawl.CrawlPolicy:
    return crawl.CrawlPolicy(*read_tables(spark, data_dir, "sites", "robots_files"))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.parse_crawl_pages(
        read_table(spark, data_dir, "fetched_pages"), ["listing"]
    )


def _read_listings_and_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "fetched_pages")
    return materialize(
        crawl.parse_crawl_pages(pages, ["listing", "product"], whole_records=False)
    )


def _walk(
    parsed: DataFrame, data_dir: str, policy: crawl.CrawlPolicy | None = None
) -> DataFrame:
    categories = crawl.filter_active_categories(
        read_table(parsed.sparkSession, data_dir, "categories")
    )
    return crawl.paginate_listings(
        parsed, categories, policy or _policy(parsed.sparkSession, data_dir)
    )


def _create_crawler(spark: SparkSession, data_dir: str) -> Crawler:
    return Crawler.over(
        create_temp_catalog(spark, data_dir, "categories", *PRODUCT_TABLES), data_dir
    )


def _get_crawled_products(catalog: Store) -> DataFrame:
    """Return all products with their child row counts and the merge action from the latest crawl."""
    action = when(bool_or("is_new"), "inserted").otherwise("updated")
    merge_actions = (
        catalog.read(APPLIED)
        .groupBy("url")
        .agg(action.alias("action"), count("*").alias("times_applied"))
    )
    products = with_child_counts(*map(catalog.read, PRODUCT_TABLES))
    return products.join(merge_actions, "url", "left").fillna(
        {"action": "kept", "times_applied": 0}
    )


def listing_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages visited per run and active category, with their product link counts."""
    link_count = size("links").cast("bigint").alias("links")
    return _walk(_read_listings(spark, data_dir), data_dir).select(
        *crawl.PAGINATION_KEY, "page_no", "fetch_id", link_count
    )


def product_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product URLs each run processes within its budget, in crawl order and with their outcomes."""
    parsed = _read_listings_and_product_names(spark, data_dir)
    policy = _policy(spark, data_dir)
    return crawl.build_product_queue(_walk(parsed, data_dir, policy), parsed, policy)


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per run and category: the number of products advertised, linked and parsed."""
    parsed = _read_listings_and_product_names(spark, data_dir)
    return audits.compute_listing_coverage(_walk(parsed, data_dir), parsed)


def listing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added to, removed from or moved within a category listing between consecutive runs."""
    return audits.diff_listings(_walk(_read_listings(spark, data_dir), data_dir))


def next_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing and product URLs each run still needs to fetch to start and finish crawling its categories."""
    pages, categories = read_tables(spark, data_dir, "fetched_pages", "categories")
    parsed = materialize(
        crawl.parse_crawl_pages(
            pages, ["home", "listing", "product"], whole_records=False, all_menus=True
        )
    )
    return crawl.get_pending_requests(
        parsed, crawl.filter_active_categories(categories), _policy(spark, data_dir)
    )


def crawl_categories(
    spark: SparkSession, data_dir: str, max_level: int = 1
) -> DataFrame:
    """Insert the categories linked from home pages and return the category table; ``is_new`` flags inserted rows."""
    catalog = create_temp_catalog(spark, data_dir, "categories")
    Crawler.over(catalog, data_dir).crawl_categories(max_level)
    new_categories = catalog.read(FOUND_CATEGORIES).select(
        "url", lit(True).alias("is_new")
    )
    return (
        catalog.read("categories")
        .join(new_categories, "url", "left")
        .fillna(False, "is_new")
    )


def crawl_category_tree(
    spark: SparkSession, data_dir: str, max_level: int = 3
) -> DataFrame:
    """Crawl categories and subcategories and return the category table with parent, level and breadcrumb path."""
    return crawl_categories(spark, data_dir, max_level)


def crawl_category_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each category independently and summarize pages and queue outcomes per run and category."""
    crawler = _create_crawler(spark, data_dir)
    crawler.crawl_each_category()
    return crawler.category_summary()


def crawl_category_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl fetched categories missing from the category table and return each queue entry with its stored values."""
    crawler = _create_crawler(spark, data_dir)
    first_pages = crawler.pages.filter("page_type = 'listing'").filter(
        ~col("url").contains(crawl.PAGE_PARAMETER)
    )
    crawler.crawl_category_urls(
        first_pages.select("url")
        .distinct()
        .join(crawler.catalog.read("categories"), "url", "anti")
    )
    return crawler.category_url_summary()


def crawl_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl all active categories and return the products, each marked as inserted, updated or kept."""
    crawler = _create_crawler(spark, data_dir)
    crawler.crawl_products()
    return _get_crawled_products(crawler.catalog).select(
        *"url action name brand product_code category_id price_regular price_promo hash_content".split(),
        *"spec_count image_count first_seen_at last_seen_at".split(),
    )


def crawl_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl categories, then products, and return one summary row per run."""
    crawler = _create_crawler(spark, data_dir)
    crawler.crawl_all()
    return crawler.run_summary()


def crawl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a crawl halfway, resume it from its checkpoint and return the products with their merge counts."""
    crawler = _create_crawler(spark, data_dir)
    queue_stats = crawler.crawl_products(Pacing(max_commits=0))
    resume(
        crawler.catalog,
        Pacing(
            checkpoint_interval=math.ceil(queue_stats.products_crawled / 2),
            max_commits=1,
        ),
    )

    reopened_catalog = Store(spark, crawler.catalog.location)
    Crawler.over(reopened_catalog, data_dir).crawl_products(Pacing(resume=True))
    return _get_crawled_products(reopened_catalog).select(
        *"url name price_regular price_promo hash_content spec_count first_seen_at last_seen_at times_applied".split()
    )
