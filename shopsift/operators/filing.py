"""Assign products to categories using the breadcrumbs on their product pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    isnull,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from shopsift.functions.products import PATH_SEPARATOR
from shopsift.operators.crawl import FETCH_ORDER
from shopsift.operators.groups import get_latest_per_key, lookup
from shopsift.operators.links import select_link_urls
from shopsift.operators.page import Page
from shopsift.operators.products import extract_product_fields

BREADCRUMB_LINK_SELECTOR = ".breadcrumb a[href]"
VERDICTS = ("unknown", "filed", "confirmed", "moved")


def extract_breadcrumb_categories(pages: DataFrame, categories: DataFrame) -> DataFrame:
    """For each product ``url``, return the latest ``fetch_id`` whose breadcrumb links to stored categories.

    ``filed_id`` is the id of the last matched category and ``filed_path`` joins all matched category names.
    """

    def breadcrumb_columns(page: Page) -> dict[str, Column]:
        return {
            "trail": array_distinct(select_link_urls(page, [BREADCRUMB_LINK_SELECTOR]))
        }

    breadcrumbs = extract_product_fields(pages, breadcrumb_columns).select(
        "url", *FETCH_ORDER, posexplode("trail").alias("place", "crumb")
    )
    matched = lookup(
        breadcrumbs, categories.selectExpr("url AS crumb", "id", "name"), "crumb"
    )
    names = sort_array(collect_list(struct("place", "name")))["name"]
    aggregations = [
        max_by("id", "place").alias("filed_id"),
        array_join(names, PATH_SEPARATOR).alias("filed_path"),
    ]
    return get_latest_per_key(
        matched.groupBy("url", *FETCH_ORDER).agg(*aggregations), ["url"], FETCH_ORDER
    ).drop("fetched_at")


def reassign_categories(products: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply category assignments, returning each product's verdict, category, path and ``is_changed`` flag."""
    source_columns = {"category_id": "filed_id", "category_path": "filed_path"}
    updated_columns = {
        name: coalesce(source, name) for name, source in source_columns.items()
    }
    verdict = (
        when(isnull("fetch_id"), "unknown")
        .when(isnull("category_id"), "filed")
        .when(col("category_id") == col("filed_id"), "confirmed")
        .otherwise("moved")
    )
    return products.join(assignments, "url", "left").select(
        "id",
        verdict.alias("verdict"),
        "fetch_id",
        col("category_id").alias("old_category_id"),
        *(value.alias(name) for name, value in updated_columns.items()),
        (struct(*updated_columns.values()) != struct(*updated_columns)).alias(
            "is_changed"
        ),
    )
