"""Link graph analysis: URL reachability, subcategory discovery and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from shopsift.functions import urls
from shopsift.operators import links
from shopsift.operators.graphs import breadth_first_search, page_rank
from shopsift.operators.groups import get_latest_per_key, lookup
from shopsift.operators.page import extract
from shopsift.sources.scratch import materialize
from shopsift.sources.selector_config import Selectors


def frontier_expand(
    pages: DataFrame, sites: DataFrame, max_depth: int = 4
) -> DataFrame:
    """Return the category and product URLs within ``max_depth`` same-host links of each shop's start URLs.

    ``fetched`` is false for URLs that have not been requested yet.
    """
    internal_links = links.extract_site_links(pages).filter(
        urls.same_host("source", "url")
    )
    crawlable_links = internal_links.filter(
        urls.is_product("url") | urls.is_category("url")
    ).distinct()
    seeds = links.get_start_urls(sites).select(
        "site_id", "url", lit(None).cast("string").alias("via")
    )
    reached = breadth_first_search(
        seeds, materialize(crawlable_links).withColumn("via", col("source")), max_depth
    )
    fetched = pages.select("site_id", "url", lit(True).alias("fetched")).distinct()
    return reached.join(fetched, ["site_id", "url"], "left").select(
        "site_id",
        "url",
        col("steps").alias("depth"),
        col("via").alias("parent_url"),
        isnotnull("fetched").alias("fetched"),
    )


def discover_subcategories(
    pages: DataFrame, max_level: int = 2, selectors: Selectors | None = None
) -> DataFrame:
    """Discover each shop's categories level by level, starting with those linked from its home pages.

    A category's name and parent come from the earliest fetch that links to it at its shallowest level.
    """
    category_links = links.explode_category_links(
        links.extract_category_menus(pages, max_level > 1, selectors)
    )
    source = when(col("page_type") == "listing", col("url")).alias("source")
    earliest = F.min(struct("fetched_at", "fetch_id", "name", source))
    edges = materialize(
        category_links.groupBy("site_id", source, col("link.url").alias("url")).agg(
            earliest.alias("via")
        )
    )

    on_home_page = isnull("source")
    reached = breadth_first_search(
        edges.filter(on_home_page).drop("source"),
        edges.filter(~on_home_page),
        max_level - 1,
    )
    return reached.filter(col("steps") < max_level).select(
        "site_id",
        "url",
        (col("steps") + 1).alias("level"),
        "via.name",
        col("via.source").alias("parent_url"),
    )


def compute_link_rank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every fetched URL, using the links between the latest fetches of those URLs."""
    non_self_targets = array_except("targets", array("url")).alias("targets")
    fetches = extract(pages, links.targets).select(
        "url", "fetched_at", "fetch_id", non_self_targets
    )
    latest_fetches = get_latest_per_key(fetches, ["url"], ["fetched_at", "fetch_id"])
    # Use numeric ids so the iterations do not shuffle URLs. Materialise the ids to keep them stable.
    indexed_pages = materialize(
        latest_fetches.select(
            "url", "targets", monotonically_increasing_id().alias("id")
        )
    )

    outgoing_links = indexed_pages.select("id", explode("targets").alias("url"))
    edges = lookup(
        outgoing_links, indexed_pages.select("url", col("id").alias("target")), "url"
    )
    # A node's targets all come from one page, so it is safe to collect them into one row.
    adjacency = edges.groupBy("id").agg(collect_list("target").alias("targets"))
    all_nodes = indexed_pages.select("id", "url").join(adjacency, "id", "left")
    nodes = materialize(all_nodes.withColumn("targets", coalesce("targets", array())))

    in_degrees = nodes.select(explode("targets").alias("id")).groupBy("id").count()
    return (
        page_rank(nodes, iterations, damping)
        .join(in_degrees, "id", "left")
        .select(
            "url",
            "score",
            coalesce("count", lit(0)).alias("in_links"),
            size("targets").cast("bigint").alias("out_links"),
        )
    )
