"""Selector discovery: infer a site's selectors from its saved pages or from previously stored products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    lit,
    lower,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shopsift.functions.arrays import (
    deduplicate_by_field,
    true_condition_names,
    drop_nulls,
)
from shopsift.functions.numbers import parse_price
from shopsift.functions.text import strip
from shopsift.markup import css
from shopsift.operators.crawl import FETCH_ORDER
from shopsift.operators.groups import get_latest_per_key, lookup, prefilter_by_keys
from shopsift.operators.page import (
    Page,
    extract,
    extract_for_page_type,
    deduplicate_fetches,
)
from shopsift.sources.scratch import materialize
from shopsift.sources.selector_config import Selectors

_PRODUCT_MARKERS = ("h1", ".price, .box-price-present")

# Page type, selectors that must all match on a page, and the fields that such a page supports.
FIELD_MARKERS = (
    ("home", (), "navigation_menu"),
    ("home", (".main-menu-categories, .list-cates, .gr-cates",), "category_links"),
    ("listing", (".listproduct",), "product_cards product_links next_page"),
    ("listing", (".breadcrumb",), "breadcrumb"),
    (
        "product",
        _PRODUCT_MARKERS,
        "name price_regular price_promo price_old discount_percent gallery_images brand rating",
    ),
    (
        "product",
        (*_PRODUCT_MARKERS, ".parameter, .specs, .specifications"),
        "specifications specs_kv",
    ),
)
# Fields that support selector induction, and whether each is compared to an element's text or its parsed price.
_FIELD_VALUE_TYPES = {
    "name": "text",
    "brand": "text",
    "price_regular": "price",
    "price_promo": "price",
}


def detect_supported_fields(saved_pages: DataFrame) -> DataFrame:
    """Return the fields that the standard selectors support in each site's markup, with page counts."""

    def extract_supported_fields(page: Page) -> dict[str, Column]:
        def fields_if_matched(
            page_type: str, markers: tuple[str, ...], field_names: str
        ) -> Column:
            has_all_markers = size(page.firsts(markers, "selector_no")) == len(markers)
            return when(
                (col("page_type") == page_type) & has_all_markers,
                lit(field_names.split()),
            )

        return {
            "fields": flatten(
                drop_nulls(
                    array(*[fields_if_matched(*entry) for entry in FIELD_MARKERS])
                )
            )
        }

    page_fields = extract(saved_pages, extract_supported_fields).select(
        "site_id", "page_type", explode_outer("fields").alias("field_name")
    )
    return (
        page_fields.dropna(subset="field_name")
        .groupBy(*page_fields.columns)
        .agg(count("*").alias("pages"))
    )


def with_selectors(supported_fields: DataFrame, selectors: Selectors) -> DataFrame:
    """Add the distinct configured ``selectors`` for each row's ``page_type`` and ``field_name``."""
    cases = [
        when(
            (col("page_type") == page_type) & (col("field_name") == field),
            lit(list(field_selectors)),
        )
        for page_type, fields in selectors.items()
        for field, field_selectors in fields.items()
        if field_selectors
    ]
    return supported_fields.withColumn(
        "selectors", array_distinct(coalesce(*cases))
    ).dropna(subset="selectors")


def induce_selectors(
    pages: DataFrame, products: DataFrame, min_precision: float = 0.3, min_hits: int = 2
) -> DataFrame:
    """Infer the selectors that extract each site's stored names, brands and prices from its latest product pages.

    Every tag, class and itemprop on a page yields a candidate selector. It scores a hit if its first match, which is
    what extraction would read, has the stored value. ``precision`` is the hit rate over pages where the selector
    matches and a value is stored. Even a correct selector scores below 1 if values changed after they were stored.

    ``wins`` counts the pages where a selector is the best-ranked hit, and every selector with a win is returned. A
    site partway through a redesign therefore gets one selector per layout, rather than several for the most common.
    """
    candidates = _get_labeled_pages(pages, products).select("*", inline("proposals"))
    # Aggregate all fields at once for each selector, so only the counts are unpivoted to one row per field.
    field_counts = [
        expr(
            f"struct('{field}' AS field_name, count({field}) AS pages, count_if({field} = {value_col}) AS hits)"
        )
        for field, value_col in _FIELD_VALUE_TYPES.items()
    ]
    per_selector = candidates.groupBy("site_id", "selector").agg(
        array(*field_counts).alias("tallies")
    )
    scores = per_selector.select("site_id", "selector", inline("tallies")).filter(
        col("hits") >= min_hits
    )
    eligible = scores.withColumn("precision", try_divide("hits", "pages")).filter(
        col("precision") >= min_precision
    )

    # Break ties in favour of the longer selector: it is more specific and less likely to match something else later.
    sort_key = expr(
        "struct(-hits * precision, -length(selector), selector, pages, hits, precision)"
    )
    site_field_key = ["site_id", "field_name"]
    matched_fields = true_condition_names(
        {
            field: col(field) == col(value_col)
            for field, value_col in _FIELD_VALUE_TYPES.items()
        }
    )
    hits = candidates.select(
        "site_id", "fetch_id", "selector", explode(matched_fields).alias("field_name")
    )
    per_page = lookup(hits, eligible, [*site_field_key, "selector"]).groupBy(
        *site_field_key, "fetch_id"
    )
    best_selectors = (
        per_page.agg(F.min(sort_key).alias("best"))
        .groupBy(*site_field_key, "best")
        .agg(count("*").alias("wins"))
    )
    ranked = best_selectors.withColumn(
        "place", row_number().over(Window.partitionBy(*site_field_key).orderBy("best"))
    )
    return ranked.select(
        *site_field_key,
        "place",
        "best.selector",
        "best.pages",
        "best.hits",
        "best.precision",
        "wins",
    )


def collect_induced_selectors(induced_selectors: DataFrame) -> DataFrame:
    """Collect the output of :func:`induce_selectors` into one ``selectors`` array per site and field, best first."""
    sorted_selectors = sort_array(collect_list(struct("place", "selector")))["selector"]
    return induced_selectors.groupBy(
        "site_id", lit("product").alias("page_type"), "field_name"
    ).agg(sorted_selectors.alias("selectors"))


def _get_labeled_pages(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Return each stored product's latest page, with its ``proposals`` and the stored values in comparable form."""
    fingerprints = {
        field: _fingerprint(strip(field))
        for field, value_type in _FIELD_VALUE_TYPES.items()
        if value_type == "text"
    }
    fetches = get_latest_per_key(
        pages.filter("page_type = 'product'").select("url", *FETCH_ORDER),
        ["url"],
        FETCH_ORDER,
    )
    labels = materialize(
        fetches.join(products.withColumns(fingerprints), "url").select(
            "fetch_id", *_FIELD_VALUE_TYPES
        )
    )
    candidates = deduplicate_fetches(
        extract_for_page_type(
            prefilter_by_keys(pages, labels, "fetch_id"),
            "product",
            _extract_candidate_selectors,
        )
    )
    return materialize(
        candidates.select("site_id", "fetch_id", "proposals").join(labels, "fetch_id")
    )


def _fingerprint(text: Column) -> Column:
    """Hash the text, ignoring case and spaces. Return null for an empty string."""
    return when(text != "", xxhash64(lower(replace(text, lit(" ")))))


def _extract_candidate_selectors(page: Page) -> dict[str, Column]:
    """Extract ``proposals``: each candidate ``selector`` with its first match's ``text`` fingerprint and ``price``."""

    def generate_candidates(element: Column) -> Column:
        tag = element["tag"]
        span = element["span"].alias("span")
        by_property = concat(tag, lit("[itemprop='"), element["@itemprop"], lit("']"))
        by_class = transform(
            element["classes"], lambda class_name: concat_ws(".", tag, class_name)
        )
        selectors = drop_nulls(concat(array(tag, by_property), by_class))
        return transform(
            selectors, lambda selector: struct(selector.alias("selector"), span)
        )

    def extract_values(candidate: Column) -> Column:
        text = page.text(candidate)
        values = [_fingerprint(text).alias("text"), parse_price(text).alias("price")]
        return struct(candidate["selector"].alias("selector"), *values)

    candidates = flatten(
        transform(
            page.elements("tag", "classes", "@itemprop", "span"), generate_candidates
        )
    )
    supported = F.filter(
        deduplicate_by_field(candidates, "selector"),
        lambda candidate: css.is_supported(candidate["selector"]),
    )
    return {"proposals": transform(supported, extract_values)}
