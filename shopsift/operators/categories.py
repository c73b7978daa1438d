"""Category discovery: build new rows for the category table from crawled links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    isnull,
    lit,
    size,
    struct,
    when,
)

from shopsift.functions import urls
from shopsift.functions.products import PATH_SEPARATOR
from shopsift.operators.crawl import FETCH_ORDER, RUN_KEY
from shopsift.operators.groups import lookup, union_all
from shopsift.operators.ids import free_ids
from shopsift.operators.links import explode_category_links
from shopsift.operators.sequences import with_row_number
from shopsift.sources.scratch import materialize


def find_new_categories(
    assessed_pages: DataFrame,
    existing: DataFrame,
    used_ids: DataFrame,
    max_level: int = 1,
) -> DataFrame:
    """Return category rows for linked URLs that are not stored yet, each with the run that discovered it.

    ``assessed_pages`` has each page's linked ``categories`` and ``allowed`` flag. Discovery is breadth-first: level 1
    comes from home page links, and each deeper level from new links on the previous level's first listing pages.
    New IDs are assigned after ``used_ids`` in discovery order, which is the order in which a crawl visits categories.
    """
    if max_level < 1:
        raise ValueError("categories start at level 1")
    pages = assessed_pages.filter("allowed")
    home_pages = pages.filter("page_type = 'home'").selectExpr(
        "*", "bigint(NULL) parent_id", "string(NULL) parent_path"
    )
    links_by_level = [materialize(_get_first_occurrences(home_pages))]
    new_categories = _build_category_rows(
        links_by_level[0].join(existing, "url", "left_anti"), 1, used_ids
    )
    while len(links_by_level) < max_level and not links_by_level[-1].isEmpty():
        frontier = union_all([existing, new_categories]).join(
            links_by_level[-1], "url", "left_semi"
        )
        parents = frontier.selectExpr(
            "url", "id AS parent_id", "coalesce(breadcrumb_path, name) AS parent_path"
        )
        child_links = _get_first_occurrences(
            lookup(pages.filter("page_type = 'listing'"), parents, "url")
        )
        links_by_level.append(
            materialize(child_links.join(union_all(links_by_level), "url", "left_anti"))
        )
        new_children = _build_category_rows(
            links_by_level[-1].join(existing, "url", "left_anti"),
            len(links_by_level),
            union_all([used_ids, new_categories]),
        )
        new_categories = new_categories.unionByName(new_children)
    return new_categories


def _get_first_occurrences(pages: DataFrame) -> DataFrame:
    metadata_cols = (*FETCH_ORDER, *RUN_KEY, "parent_id", "parent_path")
    links = explode_category_links(pages).select(*metadata_cols, "link.url", "name")
    return (
        links.groupBy("url")
        .agg(F.min(struct(*metadata_cols, "name")).alias("first"))
        .select("url", "first.*")
    )


def _build_category_rows(
    new_links: DataFrame, level: int, used_ids: DataFrame
) -> DataFrame:
    categories = with_row_number(
        new_links, [], ["fetched_at", "url"], "id", start=free_ids(used_ids).start
    ).select(
        *RUN_KEY,
        "id",
        "name",
        "url",
        urls.normalize(col("url")).alias("canonical_url"),
        urls.extract_slug("url").alias("slug"),
        "parent_id",
        concat_ws(PATH_SEPARATOR, "parent_path", "name").alias("breadcrumb_path"),
        lit(level).alias("level"),
        lit(True).alias("is_active"),
        col("fetched_at").alias("created_at"),
        col("fetched_at").alias("updated_at"),
    )
    return materialize(categories)


def find_unusable_home_pages(assessed_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the sites whose home pages yielded no categories, with the ``reason``: missing, blocked or unparsed."""
    home_pages = assessed_pages.filter("page_type = 'home'").withColumn(
        "usable", col("allowed") & (size("categories") > 0)
    )
    site_status = home_pages.groupBy("site_id").agg(
        bool_or("allowed").alias("allowed"), bool_or("usable").alias("usable")
    )
    reason = (
        when(isnull("allowed"), "missing")
        .when(col("allowed"), "unparsed")
        .otherwise("blocked")
    )
    failed_sites = sites.join(site_status, "site_id", "left").filter(
        "usable IS NOT TRUE"
    )
    return failed_sites.select(
        "site_id", col("base_url").alias("url"), reason.alias("reason")
    )
