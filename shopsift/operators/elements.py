"""Flatten pages into element tables so that markup can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from shopsift.operators.page import (
    Page,
    extract,
    deduplicate_fetches,
    parse,
    text_from_pool,
    explode_per_fetch,
)

HEADING_SELECTOR = "title, h1, h2, h3"


def explode_elements(pages: DataFrame) -> DataFrame:
    """Return one row per element of each fetch, with its tree position, tag, classes and href."""

    def element_columns(page: Page) -> dict[str, Column]:
        return {
            "elements": page.elements(
                "pre", "parent", "depth", "descendants", "tag", "classes", "@href"
            )
        }

    # Deduplicate before parsing, because the parsed elements are larger than the source page.
    parsed = parse(deduplicate_fetches(pages), element_columns)
    return parsed.select("fetch_id", inline("elements")).withColumnRenamed(
        "@href", "href"
    )


def extract_element_texts(
    pages: DataFrame, selector: str = HEADING_SELECTOR
) -> DataFrame:
    """Extract the raw text, stripped text and outer HTML of every element matching the selector."""

    def text_columns(page: Page) -> dict[str, Column]:
        return {
            "texts": page.all([selector], "tag", "raw_span", "span", "html_span"),
            "pool": page.pool,
        }

    spans = {"raw_text": "raw_span", "text": "span", "outer_html": "html_span"}
    elements = explode_per_fetch(extract(pages, text_columns), "texts")
    return elements.select(
        "fetch_id",
        "position",
        "tag",
        *(text_from_pool(span).alias(name) for name, span in spans.items()),
    )
