"""Extract product links, pagination and category details from individual listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from shopsift.functions import urls
from shopsift.functions.arrays import (
    first_non_empty_array,
    first_non_null_result,
    find_first,
    let,
    drop_nulls,
)
from shopsift.functions.numbers import first_integer
from shopsift.functions.text import first_longer_than, or_empty
from shopsift.operators.links import select_link_urls
from shopsift.operators.page import (
    Page,
    extract_for_page_type,
    inside,
    deduplicate_fetches,
)
from shopsift.sources.selector_config import Selectors

# Breadcrumb entries that are not category names.
IGNORED_BREADCRUMB_LABELS = ("", "Home", "Trang chủ", ">")


def listed_products(page: Page) -> dict[str, Column]:
    """Extract ``links``, the deduplicated product URLs in their original order."""
    return {
        "links": F.filter(
            array_distinct(select_link_urls(page, page.fields["product_links"])),
            urls.is_product,
        )
    }


def pagination(page: Page) -> dict[str, Column]:
    """Extract ``has_next``, ``current_page`` and ``max_page``.

    ``has_next`` is true if there is a next-page link or the active page number is below the maximum.
    """

    def parse_page_numbers(anchors: Column) -> Column:
        return drop_nulls(
            transform(
                anchors, lambda anchor: let(page.text(anchor), parse_whole_number)
            )
        )

    def parse_whole_number(text: Column) -> Column:
        return when(text.rlike(r"\A[0-9]+\z"), text).cast("double")

    page_links = page.all(page.fields["page_numbers"], "span", "@class")
    active_links = F.filter(
        page_links, lambda anchor: anchor["@class"].contains("active")
    )
    current_page = try_element_at(parse_page_numbers(active_links), lit(-1))
    max_page = array_max(parse_page_numbers(page_links))
    return {
        "has_next": (size(_next_page_hrefs(page)) > 0)
        | ((current_page > 0) & (current_page < max_page)).eqNullSafe(True),
        "current_page": current_page.try_cast("int"),
        "max_page": max_page.try_cast("int"),
    }


def next_page_url(page: Page) -> dict[str, Column]:
    """Extract ``next_url``, the absolute URL of the first crawlable next-page link."""
    href = find_first(_next_page_hrefs(page), urls.is_followed)
    return {
        "next_url": let(
            href, lambda next_href: urls.resolve_url(page.origin, next_href)
        )
    }


def _next_page_hrefs(page: Page) -> Column:
    return F.filter(
        page.values(page.fields["next_page"], "@href"), lambda href: ~href.isin("", "#")
    )


def advertised_count(page: Page) -> dict[str, Column]:
    """Extract ``product_count``, the category's product count as displayed on the page."""
    return {
        "product_count": first_non_null_result(
            page.texts("product_count"), first_integer
        )
    }


def heading(page: Page) -> dict[str, Column]:
    """Extract ``title`` and ``breadcrumb``. Nested breadcrumb elements produce duplicate labels."""

    def get_breadcrumb_labels(container: Column) -> Column:
        return F.filter(
            transform(container["inner"], page.text),
            lambda text: ~text.isin(*IGNORED_BREADCRUMB_LABELS),
        )

    containers = page.firsts(
        page.fields["breadcrumb"], inner=inside("li, a, span", "span")
    )
    return {
        "title": or_empty(first_longer_than(page.texts("title"), 2)),
        "breadcrumb": first_non_empty_array(
            transform(containers, get_breadcrumb_labels)
        ),
    }


def product_links(pages: DataFrame, selectors: Selectors | None = None) -> DataFrame:
    """Return one row per listing fetch and product URL."""
    listings = deduplicate_fetches(
        extract_for_page_type(pages, "listing", listed_products, selectors=selectors)
    )
    return listings.select(
        "fetch_id", posexplode("links").alias("position", "url")
    ).select("fetch_id", "url", "position")


def extract_listing_pagination(
    pages: DataFrame, selectors: Selectors | None = None
) -> DataFrame:
    """Return one row per listing fetch with its :func:`pagination` columns and next-page URL."""
    listings = deduplicate_fetches(
        extract_for_page_type(
            pages, "listing", pagination, next_page_url, selectors=selectors
        )
    )
    return listings.select(
        "fetch_id", "has_next", "next_url", "current_page", "max_page"
    )


def extract_category_info(
    pages: DataFrame, selectors: Selectors | None = None
) -> DataFrame:
    """Return one row per listing fetch with its title, advertised product count and breadcrumb."""
    listings = deduplicate_fetches(
        extract_for_page_type(
            pages, "listing", heading, advertised_count, selectors=selectors
        )
    )
    return listings.select("fetch_id", "title", "product_count", "breadcrumb")
