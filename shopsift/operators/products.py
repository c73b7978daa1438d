"""Parse product pages into product records.

Null and '' are intentionally distinct: when a record is merged, '' overwrites a stored value and null does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    get,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from shopsift.functions import numbers, urls
from shopsift.functions.arrays import (
    first_non_empty_array,
    first_non_null_result,
    find_first,
    let,
    drop_nulls,
)
from shopsift.functions.products import code_in_assignment, code_in_json, content_hash
from shopsift.functions.text import (
    first_longer_than,
    keep_if_longer_than,
    null_if_empty,
    or_empty,
    strip,
)
from shopsift.operators.page import (
    Extractor,
    Page,
    extract_for_page_type,
    inside,
    deduplicate_fetches,
)
from shopsift.sources.selector_config import Selectors

RECORD_COLUMNS = (
    "fetch_id url canonical_url slug name brand product_code price_regular price_promo price_old discount_percent "
    "short_desc full_desc_html availability warranty_info shipping_info rating_avg review_count meta_title meta_desc "
    "specifications images hash_content crawled_at"
).split()


def name(page: Page) -> dict[str, Column]:
    """Extract ``name``, which is '' if the page has no product."""
    return {"name": or_empty(first_longer_than(page.texts("name"), 3))}


def identity(page: Page) -> dict[str, Column]:
    """Extract ``brand``, ``canonical_url``, ``slug``, ``meta_title`` and ``meta_desc``."""

    def extract_brand(element: Column) -> Column:
        return coalesce(
            strip(null_if_empty(element["@data-brand"])),
            keep_if_longer_than(element["text"], 1),
        )

    canonical_url = get(page.values(["link[rel='canonical']"], "@href"), 0)
    return {
        "brand": or_empty(
            first_non_null_result(
                page.firsts(page.fields["brand"], "@data-brand", "text"), extract_brand
            )
        ),
        "canonical_url": coalesce(null_if_empty(canonical_url), page.url),
        "slug": urls.extract_slug(page.url),
        "meta_title": get(page.values(["title"], "text"), 0),
        "meta_desc": get(
            transform(page.values(["meta[name='description']"], "@content"), or_empty),
            0,
        ),
    }


def pricing(page: Page) -> dict[str, Column]:
    """Extract ``price_regular``, ``price_promo``, ``price_old`` and ``discount_percent``."""
    parsers = dict.fromkeys(
        ("price_regular", "price_promo", "price_old"), numbers.parse_price
    )
    parsers["discount_percent"] = numbers.parse_percentage
    return {
        field: first_non_null_result(page.texts(field), parser)
        for field, parser in parsers.items()
    }


def code(page: Page) -> dict[str, Column]:
    """Extract ``code``, a struct of ``product_code`` and its ``origin`` (json_ld, pattern, meta or none)."""

    def get_first_code(origin: str, candidates: Column) -> Column:
        origin_column = lit(origin).alias("origin")
        return get(
            transform(
                drop_nulls(candidates),
                lambda value: struct(value.alias("product_code"), origin_column),
            ),
            0,
        )

    json_ld_scripts = page.all(["script[type='application/ld+json']"], "raw_text")[
        "raw_text"
    ]
    meta_contents = page.values(page.fields["product_code"], "@content")
    return {
        "code": coalesce(
            get_first_code("json_ld", transform(json_ld_scripts, code_in_json)),
            get_first_code(
                "pattern", array_remove(array(code_in_assignment(page.html)), "")
            ),
            get_first_code("meta", transform(array_remove(meta_contents, ""), strip)),
            struct(lit("").alias("product_code"), lit("none").alias("origin")),
        )
    }


def texts(page: Page) -> dict[str, Column]:
    """Extract the descriptions, ``availability``, ``warranty_info`` and ``shipping_info``."""
    return {
        **short_description(page),
        "full_desc_html": _full_description(page)["outer_html"],
        "availability": or_empty(first_longer_than(page.texts("availability"), 0)),
        "warranty_info": or_empty(first_longer_than(page.texts("warranty_info"), 5)),
        "shipping_info": or_empty(first_longer_than(page.texts("shipping_info"), 5)),
    }


def description_text(page: Page) -> dict[str, Column]:
    """Extract ``full_desc_text``, the full description as plain text. The catalogue does not store this column."""
    return {"full_desc_text": _full_description(page, "text")["text"]}


def _full_description(page: Page, *properties: str) -> Column:
    sections = page.firsts(page.fields["full_desc"], "outer_html", *properties)
    return find_first(sections, lambda section: length(section["outer_html"]) > 20)


def short_description(page: Page) -> dict[str, Column]:
    """Extract only ``short_desc``."""
    return {"short_desc": first_longer_than(page.texts("short_desc"), 10)}


def rating(page: Page) -> dict[str, Column]:
    """Extract ``rating_avg`` and ``review_count`` from the first matching selector, even if its text is empty."""
    text = get(page.texts("rating"), 0)
    return {
        "rating_avg": numbers.parse_rating(text),
        "review_count": numbers.parse_review_count(text),
    }


def specifications(page: Page) -> dict[str, Column]:
    """Extract ``specifications``, the key-value pairs from the first container and item selector that yield any.

    Each pair comes from an item's first two table cells, falling back to its text split at the first colon.
    """

    def is_valid_pair(parts: Column) -> Column:
        return size(array_remove(parts, "")) == 2

    def extract_pair(item: Column) -> Column:
        text_parts = transform(split(page.text(item), ":", 2), strip)
        return let(
            transform(item["inner"], page.text),
            lambda cells: when(is_valid_pair(cells), cells).otherwise(text_parts),
        )

    def filter_by_container(container: Column, items: Column) -> Column:
        return F.filter(
            items,
            lambda item: (item["pre"] - container["pre"]).between(
                0, container["descendants"]
            ),
        )

    def to_specification(pair: Column) -> Column:
        return struct(
            pair[0].alias("spec_key"),
            pair[1].alias("spec_value"),
            lit("").alias("spec_group"),
        )

    matches = page.all(
        page.fields["specs_kv"],
        "selector_no",
        "pre",
        "span",
        inner=inside("td, th", "span", first=2),
    )
    parsed_items = transform(
        matches, lambda item: item.withField("pair", extract_pair(item))
    )
    valid_items = F.filter(parsed_items, lambda item: is_valid_pair(item["pair"]))
    containers = page.firsts(page.fields["specifications"], "pre", "descendants")
    per_container = let(
        valid_items,
        lambda items: transform(
            containers, lambda container: filter_by_container(container, items)
        ),
    )
    selected_items = _first_selector_matches(first_non_empty_array(per_container))
    return {"specifications": transform(selected_items["pair"], to_specification)}


def images(page: Page) -> dict[str, Column]:
    """Extract ``images`` from the first selector that matches an image with a source URL.

    Images without a source are dropped but still count toward ``position``.
    """

    def get_source_url(image: Column) -> Column:
        return coalesce(null_if_empty(image["@src"]), image["@data-src"])

    def to_image(image: Column) -> Column:
        return struct(
            let(
                get_source_url(image), lambda url: urls.resolve_url(page.origin, url)
            ).alias("image_url"),
            or_empty(image["@alt"]).alias("alt"),
            image["match_no"].alias("position"),
            (image["match_no"] == 0).alias("is_primary"),
        )

    matches = page.all(
        page.fields["gallery_images"],
        "selector_no",
        "match_no",
        "@src",
        "@data-src",
        "@alt",
    )
    return {
        "images": transform(
            _first_selector_matches(
                F.filter(matches, lambda image: get_source_url(image) != "")
            ),
            to_image,
        )
    }


def _first_selector_matches(elements: Column) -> Column:
    return let(
        elements,
        lambda matches: F.filter(
            matches, lambda element: element["selector_no"] == matches[0]["selector_no"]
        ),
    )


RECORD_EXTRACTORS = (
    name,
    identity,
    code,
    pricing,
    texts,
    rating,
    specifications,
    images,
)


def extract_product_fields(
    pages: DataFrame, *extractors: Extractor, selectors: Selectors | None = None
) -> DataFrame:
    """Return one row per product page fetch with the extractors' columns."""
    return deduplicate_fetches(
        extract_for_page_type(pages, "product", *extractors, selectors=selectors)
    )


def parse_product_pages(
    pages: DataFrame, selectors: Selectors | None = None
) -> DataFrame:
    """Parse every product page into a full record with crawl run metadata. Duplicates and nameless pages are kept."""
    return to_product_records(
        extract_for_page_type(pages, "product", *RECORD_EXTRACTORS, selectors=selectors)
    )


def to_product_records(extracted: DataFrame) -> DataFrame:
    """Convert pages with the ``RECORD_EXTRACTORS`` columns into product records with crawl run metadata."""
    derived_columns = {
        "product_code": col("code.product_code"),
        "hash_content": content_hash(),
        "crawled_at": col("fetched_at"),
    }
    return extracted.withColumns(derived_columns).select(
        "site_id", "session_id", "fetched_at", *RECORD_COLUMNS
    )


def is_product_record() -> Column:
    """Return whether a parsed page is a product record, which requires a non-empty name."""
    return col("name") != ""


def get_unparsed_pages(parsed: DataFrame) -> DataFrame:
    """Return error rows for the fetches from :func:`parse_product_pages` that contain no product."""
    unparsed = parsed.filter(~is_product_record())
    return unparsed.select(
        "site_id", "session_id", "url", "fetch_id", lit("unparsed").alias("reason")
    ).distinct()
