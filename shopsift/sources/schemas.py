"""Table schemas and catalog integrity constraints."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

_COLUMNS = {
    "sites": """
        site_id bigint NOT NULL, base_url string NOT NULL, site_domain string NOT NULL, user_agent string,
        robots_check boolean, min_delay double, max_products int, max_pages_per_category int,
        start_paths array<string>""",
    "selector_rules": """
        rule_id bigint NOT NULL, rule_set string NOT NULL, page_type string NOT NULL, field_name string NOT NULL,
        priority int, selector string""",
    "robots_files": """
        robots_id bigint NOT NULL, site_id bigint NOT NULL, fetched_at timestamp_ntz NOT NULL, status_code int,
        body string""",
    "fetched_pages": """
        fetch_id bigint NOT NULL, site_id bigint NOT NULL, session_id string NOT NULL, url string NOT NULL,
        page_type string NOT NULL, fetched_at timestamp_ntz NOT NULL, html string""",
    "pages": "page_id bigint NOT NULL, url string, html string",
    "scraped_products": """
        record_id bigint NOT NULL, session_id string NOT NULL, url string NOT NULL, canonical_url string,
        name string NOT NULL, brand string, product_code string, price_regular double, price_promo double,
        price_old double, discount_percent double, short_desc string, full_desc_html string, availability string,
        warranty_info string, shipping_info string, rating_avg double, review_count int, meta_title string,
        meta_desc string, specifications array<struct<spec_key: string, spec_value: string, spec_group: string>>,
        images array<struct<image_url: string, alt: string, position: int, is_primary: boolean>>,
        crawled_at timestamp_ntz NOT NULL""",
    "categories": """
        id bigint NOT NULL, name string NOT NULL, url string NOT NULL, canonical_url string, slug string,
        parent_id bigint, breadcrumb_path string, level int, is_active boolean, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "products": """
        id bigint NOT NULL, url string NOT NULL, canonical_url string, slug string, product_code string,
        name string NOT NULL, brand string, model string, category_id bigint, category_path string,
        short_desc string, full_desc_html string, availability string, warranty_info string, shipping_info string,
        price_regular double, price_promo double, discount_percent double, rating_avg double, rating_count int,
        review_count int, meta_title string, meta_desc string, hash_content string, first_seen_at timestamp_ntz,
        last_seen_at timestamp_ntz, crawled_at timestamp_ntz""",
    "product_specs": """
        id bigint NOT NULL, product_id bigint NOT NULL, spec_key string NOT NULL, spec_value string,
        spec_group string, position int""",
    "product_images": """
        id bigint NOT NULL, product_id bigint NOT NULL, image_url string NOT NULL, position int, alt string,
        is_primary boolean""",
    "price_history": """
        id bigint NOT NULL, product_id bigint NOT NULL, price_regular double, price_promo double,
        discount_percent double, recorded_at timestamp_ntz""",
    "crawl_logs": """
        id bigint NOT NULL, session_id string NOT NULL, url string NOT NULL, status_code int, response_time double,
        error_message string, crawled_at timestamp_ntz""",
}

CATALOG_TABLES = (
    "categories",
    "products",
    "product_specs",
    "product_images",
    "price_history",
    "crawl_logs",
)

# Maximum length in characters of the catalog's string columns.
MAX_LENGTHS = {
    "categories": {"url": 500, "canonical_url": 500, "name": 255, "slug": 255},
    "products": {
        "url": 500,
        "canonical_url": 500,
        "name": 500,
        "slug": 255,
        "model": 255,
        "warranty_info": 255,
        "shipping_info": 255,
        "meta_title": 255,
        "product_code": 100,
        "brand": 100,
        "hash_content": 64,
        "availability": 50,
    },
    "product_specs": {"spec_key": 255, "spec_group": 255},
    "product_images": {"image_url": 500, "alt": 255},
    "price_history": {},
    "crawl_logs": {"url": 500, "session_id": 64},
}

# Maps each table to (foreign key column, table whose id it references).
FOREIGN_KEYS = {
    "categories": ("parent_id", "categories"),
    "products": ("category_id", "categories"),
    "product_specs": ("product_id", "products"),
    "product_images": ("product_id", "products"),
    "price_history": ("product_id", "products"),
}

UNIQUE_KEYS = {
    "categories": ("url",),
    "products": ("url",),
    "product_specs": ("product_id", "spec_key"),
}


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(_COLUMNS[table])


def get_required_columns(table: str) -> list[str]:
    """Return the names of a table's non-nullable columns."""
    return [field.name for field in schema_of(table) if not field.nullable]
