"""Data quality checks on crawl results: completeness, change detection and extraction drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    size,
    stack,
    struct,
    when,
)

from shopsift.functions.arrays import true_condition_names
from shopsift.functions.products import content_hash, selling_price
from shopsift.operators import products
from shopsift.operators.crawl import (
    FETCH_ORDER,
    RUN_KEY,
    PAGINATION_KEY,
    get_listed_product_urls,
    get_product_fetches,
)
from shopsift.operators.groups import get_latest_per_key, lookup
from shopsift.operators.page import (
    Extractor,
    extract_for_page_type,
    deduplicate_fetches,
)
from shopsift.operators.sequences import (
    SkewAwareWindow,
    following,
    with_row_number,
    previous,
)
from shopsift.sources.scratch import materialize
from shopsift.sources.selector_config import Selectors

HASHED_FIELDS = ("name", "price_regular", "price_promo", "short_desc")


def compute_listing_coverage(
    listing_pages: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    """Count advertised, linked and parsed products per run and crawled category, and flag incomplete pagination."""
    pagination_stats = listing_pages.groupBy(*PAGINATION_KEY).agg(
        min_by("product_count", "page_no").alias("advertised"),
        count("*").alias("pages"),
        max_by("has_next", "page_no").alias("cut_short"),
    )
    fetched_urls = (
        get_product_fetches(parsed_pages)
        .groupBy(*RUN_KEY, "url")
        .agg(bool_or("shows_product").alias("shows_product"))
    )
    linked_urls = listing_pages.select(
        *PAGINATION_KEY, explode("links").alias("url")
    ).distinct()
    counts = (
        lookup(linked_urls, fetched_urls, [*RUN_KEY, "url"], "left")
        .groupBy(*PAGINATION_KEY)
        .agg(count("*").alias("linked"), count_if("shows_product").alias("parsed"))
    )
    shortfall = col("advertised") - least("advertised", "parsed")
    return pagination_stats.join(counts, list(PAGINATION_KEY)).select(
        *PAGINATION_KEY,
        "advertised",
        "pages",
        "linked",
        "parsed",
        "cut_short",
        shortfall.alias("shortfall"),
    )


def diff_listings(listing_pages: DataFrame) -> DataFrame:
    """Return the products that entered, left or moved within a category's listing between consecutive runs."""
    category_key = ["site_id", "category_id"]
    session = col("session_id")
    adjacent_runs = SkewAwareWindow.of(
        materialize(
            listing_pages.filter(col("page_no") == 1).select(
                *PAGINATION_KEY, "fetched_at"
            )
        ),
        category_key,
        ["fetched_at", session],
    ).scan(earlier=previous(session), later=following(session))
    positions = with_row_number(
        materialize(get_listed_product_urls(listing_pages, PAGINATION_KEY)),
        PAGINATION_KEY,
        ["place"],
        "number",
    )

    # Emit each position twice: as the new value in its own run's diff and as the old value in the next run's.
    position = col("number")
    null_position = lit(None).cast("bigint")
    stacked = stack(
        lit(2),
        when(isnotnull("earlier"), session),
        null_position,
        position,
        "later",
        position,
        null_position,
    )
    comparison = (
        lookup(positions, adjacent_runs.rows, PAGINATION_KEY)
        .select(
            *category_key, "url", stacked.alias("session_id", "old_place", "new_place")
        )
        .dropna(subset="session_id")
        .groupBy(*category_key, "session_id", "url")
        .agg(
            F.max("old_place").alias("old_place"), F.max("new_place").alias("new_place")
        )
    )
    change_type = (
        when(isnull("old_place"), "entered")
        .when(isnull("new_place"), "left")
        .otherwise("moved")
    )
    return comparison.filter(~equal_null("old_place", "new_place")).select(
        *category_key,
        "session_id",
        "url",
        change_type.alias("movement"),
        "old_place",
        "new_place",
    )


def detect_extraction_drift(
    pages: DataFrame, selectors: Selectors | None = None
) -> DataFrame:
    """Compute field fill rates per run. ``drifted`` flags a price fill rate below half that of the previous run."""
    extractors = (
        products.name,
        products.pricing,
        products.specifications,
        products.images,
    )
    is_product = products.is_product_record()
    fill_flags = {
        "with_name": is_product,
        "with_price": is_product & isnotnull("price_regular"),
        "with_specs": is_product & (size("specifications") > 0),
        "with_images": is_product & (size("images") > 0),
    }
    fetches = deduplicate_fetches(
        extract_for_page_type(
            pages, "product", *extractors, selectors=selectors
        ).withColumns(fill_flags)
    )
    runs = fetches.groupBy(*RUN_KEY).agg(
        F.min("fetched_at").alias("started_at"),
        count("*").alias("pages"),
        *[count_if(name).alias(name) for name in fill_flags],
    )
    run_rates = materialize(
        runs.withColumn("price_rate", col("with_price") / col("pages"))
    )
    rate = col("price_rate")
    comparison = (
        SkewAwareWindow.of(run_rates, ["site_id"], ["started_at", "session_id"])
        .scan(previous_rate=previous(rate))
        .rows
    )
    return comparison.withColumn(
        "drifted", coalesce(rate < col("previous_rate") / 2, lit(False))
    )


def _get_latest_records(
    pages: DataFrame,
    columns: tuple[str, ...],
    *extractors: Extractor,
    selectors: Selectors | None,
) -> DataFrame:
    """Return the given columns from each URL's latest fetch that contains a product."""
    parsed_pages = extract_for_page_type(
        pages, "product", products.name, *extractors, selectors=selectors
    )
    records = parsed_pages.select(
        "url",
        products.is_product_record().alias("shows_product"),
        *FETCH_ORDER,
        *columns,
    )
    return get_latest_per_key(records, ["url"], ["shows_product", *FETCH_ORDER]).filter(
        "shows_product"
    )


def audit_discounts(
    pages: DataFrame, tolerance: float = 1.0, selectors: Selectors | None = None
) -> DataFrame:
    """Check that each claimed discount matches the product's prices within ``tolerance`` percentage points."""
    price_cols = ("price_regular", "price_promo", "price_old", "discount_percent")
    discounted = _get_latest_records(
        pages, price_cols, products.pricing, selectors=selectors
    ).dropna(subset="discount_percent")
    original_price = coalesce("price_old", "price_regular")
    current_price = selling_price()
    claimed = col("discount_percent")
    implied = 100 * (original_price - current_price) / original_price
    verdict = (
        when(isnull(implied), "unknown")
        .when(claimed - implied > tolerance, "overstated")
        .when(implied - claimed > tolerance, "understated")
        .otherwise("fair")
    )
    return discounted.select(
        "url",
        claimed.alias("claimed"),
        original_price.alias("before_price"),
        current_price.alias("now_price"),
        implied.alias("implied"),
        verdict.alias("verdict"),
    )


def detect_changes(
    pages: DataFrame, stored_products: DataFrame, selectors: Selectors | None = None
) -> DataFrame:
    """Compare each URL's latest record to the stored product by content hash: new, changed, unchanged or gone."""
    content = struct(*HASHED_FIELDS)
    records = _get_latest_records(
        pages,
        HASHED_FIELDS,
        products.pricing,
        products.short_description,
        selectors=selectors,
    )
    incoming = records.select(
        "url", content.alias("new"), content_hash().alias("new_hash")
    )
    existing = stored_products.select(
        "url", content.alias("old"), col("hash_content").alias("old_hash")
    )
    change_type = (
        when(isnull("old"), "new")
        .when(isnull("new"), "gone")
        .when(col("old_hash") == col("new_hash"), "unchanged")
        .otherwise("changed")
    )
    in_both = isnotnull("old") & isnotnull("new")
    changed_fields = true_condition_names(
        {
            name: in_both & ~equal_null(f"old.{name}", f"new.{name}")
            for name in HASHED_FIELDS
        }
    )
    return incoming.join(existing, "url", "full").select(
        "url",
        change_type.alias("verdict"),
        "old_hash",
        "new_hash",
        changed_fields.alias("changed_fields"),
    )
