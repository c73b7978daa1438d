"""Queries that extract and audit data from product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, posexplode

from shopsift.operators import audits, products
from shopsift.operators.page import Extractor
from shopsift.plans import intake
from shopsift.sources.scratch import scratch_path
from shopsift.sources.selector_config import load_selectors
from shopsift.sources.tables import read_table, read_tables


def _extract_fields(
    spark: SparkSession, data_dir: str, *extractors: Extractor
) -> DataFrame:
    return products.extract_product_fields(
        read_table(spark, data_dir, "fetched_pages"), *extractors
    )


def parse_products(
    spark: SparkSession, data_dir: str, selector_file: str | None = None
) -> DataFrame:
    """Parse each fetched product page into one wide record. Pages that contain no product are quarantined."""
    pages = read_table(spark, data_dir, "fetched_pages")
    return intake.parse_products(
        pages,
        scratch_path(spark, "unparsed-pages"),
        load_selectors(spark, selector_file),
    )


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, brand, canonical URL, slug and SEO metadata from each fetched product page."""
    fields = _extract_fields(spark, data_dir, products.name, products.identity)
    return fields.select(
        "fetch_id", "name", "brand", "canonical_url", "slug", "meta_title", "meta_desc"
    )


def product_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prices and discount from each fetched product page."""
    fields = _extract_fields(spark, data_dir, products.pricing)
    return fields.select(
        "fetch_id", "price_regular", "price_promo", "price_old", "discount_percent"
    )


def product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product code from each fetched product page, along with where it was found."""
    return _extract_fields(spark, data_dir, products.code).select("fetch_id", "code.*")


def product_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the descriptions, availability, warranty and shipping information from each fetched product page."""
    return _extract_fields(
        spark, data_dir, products.texts, products.description_text
    ).select(
        "fetch_id",
        "short_desc",
        "full_desc_html",
        "full_desc_text",
        "availability",
        "warranty_info",
        "shipping_info",
    )


def product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the average rating and review count from each fetched product page."""
    return _extract_fields(spark, data_dir, products.rating).select(
        "fetch_id", "rating_avg", "review_count"
    )


def product_spec_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per specification on each fetched product page."""
    fields = _extract_fields(spark, data_dir, products.specifications)
    specs = fields.select(
        "fetch_id", posexplode("specifications").alias("position", "spec")
    )
    return specs.select("fetch_id", "position", "spec.*")


def product_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gallery image on each fetched product page."""
    images = _extract_fields(spark, data_dir, products.images).select(
        "fetch_id", inline("images")
    )
    return images.select("fetch_id", "position", "image_url", "alt", "is_primary")


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's advertised discount with the discount computed from its prices."""
    return audits.audit_discounts(read_table(spark, data_dir, "fetched_pages"))


def change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare newly parsed pages with the stored products, classifying each as new, changed, unchanged or gone."""
    return audits.detect_changes(
        *read_tables(spark, data_dir, "fetched_pages", "products")
    )
