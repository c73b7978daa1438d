"""Selector configuration: YAML that maps page types to fields, and fields to selectors in priority order."""

from __future__ import annotations

import logging
from importlib import resources

import yaml
from pyspark.sql import SparkSession

from shopsift.markup import css
from shopsift.sources import files

Selectors = dict[str, dict[str, list[str]]]

log = logging.getLogger(__name__)

# Fallback selectors, used when the configuration file is missing and for fields the standard configuration omits.
BUILT_IN_SELECTORS: Selectors = {
    "home": {
        "navigation_menu": [".main-menu a", ".main-menu-header a"],
        "category_links": [
            ".main-menu a[href]",
            ".main-menu-header a[href]",
            ".category a[href]",
            "nav a[href*='/']",
        ],
        "featured_products": [
            ".featured-products a[href]",
            ".hot-products a[href]",
            ".sale-products a[href]",
            ".owl-carousel .item a[href]",
        ],
    },
    "listing": {
        "title": ["h1", ".category-title", ".page-title", "title"],
        "product_count": [".product-count", ".results-count", ".total-items"],
        "breadcrumb": [],
        "product_links": [
            ".listproduct .item a[href]",
            ".product-item a[href]",
            ".item-img a[href]",
            "h3 a[href]",
        ],
        "next_page": ["a.next", "a[rel='next']", ".pagination .next", ".paging a.next"],
        "page_numbers": [".pagination a, .paging a"],
    },
    "product": {
        "name": ["h1", ".product-name", ".detail-title h1"],
        "brand": ["[data-brand]", ".brand", "a[href*='brand']"],
        "product_code": [
            "meta[name='product:id']",
            "meta[property='product:id']",
            "meta[name='sku']",
        ],
        "price_regular": [".price", ".box-price-present", ".price-current"],
        "price_promo": [".price-sale", ".price-promo"],
        "price_old": [".price-old", ".box-price-old", ".price-before"],
        "discount_percent": [".percent", ".box-price-percent", ".discount-percent"],
        "short_desc": [".short-desc", ".product-summary", ".product-intro"],
        "full_desc": [
            ".product-desc",
            ".description",
            ".product-content",
            ".detail-content",
        ],
        "availability": [".availability", ".stock-status", ".product-status"],
        "warranty_info": [".warranty", ".guarantee", "[class*='warranty']"],
        "shipping_info": [".shipping", ".delivery", "[class*='shipping']"],
        "specifications": [".parameter", ".specifications", ".specs"],
        "specs_kv": [".parameter__list li", ".specs tr", ".spec-item"],
        "gallery_images": [".gallery img", ".product-images img", ".item-img img"],
        "rating": [".rating", ".rating-star", ".vote-txt"],
    },
}

# Alternative page type names accepted in configuration files.
PAGE_TYPE_ALIASES = {"category": "listing", "product_detail": "product"}


def load_standard_selectors() -> Selectors:
    """Load the configuration bundled with the library."""
    bundled_yaml = (
        resources.files("shopsift").joinpath("selectors.yaml").read_text("utf-8")
    )
    return _merge_selectors(BUILT_IN_SELECTORS, parse_selectors(bundled_yaml))


def load_selectors(spark: SparkSession, path: str | None) -> Selectors:
    """Load the standard selectors with overrides from ``path``, or the built-in ones if that file is missing."""
    if path is None:
        return load_standard_selectors()
    if not files.exists(spark, path):
        log.warning("%s is missing; using the built-in selectors", path)
        return _merge_selectors(BUILT_IN_SELECTORS, {})
    return _merge_selectors(
        load_standard_selectors(), parse_selectors(files.read_text(spark, path))
    )


def parse_selectors(text: str) -> Selectors:
    """Parse YAML without applying defaults. Raise ``ValueError`` on an invalid structure or unsupported selector."""
    try:
        config = yaml.safe_load(text) or {}
    except yaml.YAMLError as error:
        raise ValueError(
            f"the selector configuration is not valid YAML: {error}"
        ) from error
    if not isinstance(config, dict) or not all(
        isinstance(fields, dict) for fields in config.values()
    ):
        raise ValueError("a selector configuration maps page types to fields")
    for page_type, fields in config.items():
        for field, selectors in fields.items():
            if not isinstance(selectors, list) or not all(
                isinstance(selector, str) for selector in selectors
            ):
                raise ValueError(f"{page_type}.{field} must be a list of selectors")
            for selector in selectors:
                css.chains(selector)
    return config


def format_selectors(selectors: Selectors) -> str:
    """Serialize a selector configuration to YAML."""
    return yaml.safe_dump(selectors, sort_keys=False)


def _merge_selectors(base: Selectors, overrides: Selectors) -> Selectors:
    merged = {page_type: dict(fields) for page_type, fields in base.items()}
    for page_type, fields in overrides.items():
        merged.setdefault(PAGE_TYPE_ALIASES.get(page_type, page_type), {}).update(
            fields
        )
    return merged
