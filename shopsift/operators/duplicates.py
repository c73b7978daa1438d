"""Detect duplicate products by URL, canonical link and product code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from shopsift.functions import urls
from shopsift.functions.text import match_key, or_empty
from shopsift.operators.graphs import connected_components, follow_pointers
from shopsift.operators.groups import lookup
from shopsift.sources.scratch import materialize


def find_duplicate_products(products: DataFrame) -> DataFrame:
    """Return products that share a normalised URL, with the oldest product of each group as ``keep_id``."""
    normalized = products.select(
        "id",
        urls.normalize(col("url")).alias("normalized_url"),
        "first_seen_at",
        "last_seen_at",
    )
    groups = normalized.groupBy("normalized_url").agg(
        count("*").alias("group_size"),
        F.min(struct(isnull("first_seen_at"), "first_seen_at", "id"))["id"].alias(
            "keep_id"
        ),
        F.min("first_seen_at").alias("group_first_seen"),
        F.max("last_seen_at").alias("group_last_seen"),
    )
    return lookup(
        normalized.select("id", "normalized_url"),
        groups.filter(col("group_size") > 1),
        "normalized_url",
    )


def get_reassigned_child_rows(
    children: DataFrame, unique_column: str | None
) -> DataFrame:
    """Return the child rows to reassign from duplicate products to the surviving product ``keep_id``.

    All are reassigned unless ``unique_column`` names a column that is unique per product. In that case, only the
    first row is reassigned for each value that the surviving product does not already have.
    """
    if unique_column:
        precedence = struct(col("product_id") != col("keep_id"), "id")
        first_rows = children.groupBy("keep_id", unique_column).agg(
            min_by(struct(*children.columns), precedence).alias("row")
        )
        children = first_rows.select("row.*")
    return children.filter("product_id != keep_id")


def _get_canonical_links(products: DataFrame) -> DataFrame:
    """Return ``id`` and ``next`` (the target product id, or null) for products with a different canonical URL."""
    sources = products.filter(~or_empty("canonical_url").isin("", col("url"))).select(
        "id", "canonical_url"
    )
    targets = products.select(
        col("url").alias("canonical_url"), col("id").alias("next")
    )
    return lookup(sources, targets, "canonical_url", "left").select("id", "next")


def resolve_canonical_chains(products: DataFrame) -> DataFrame:
    """Resolve each product's canonical chain to a final id, hop count and verdict (ok, dangling or loop)."""
    links = materialize(_get_canonical_links(products))
    chains = follow_pointers(products.select("id").join(links, "id", "left"))
    dangling_links = links.filter(isnull("next")).select(
        col("id").alias("reached"), lit(True).alias("dangles")
    )
    terminates = col("ends")
    return lookup(chains, dangling_links, "reached", "left").select(
        "id",
        when(~terminates, "loop")
        .when(col("dangles"), "dangling")
        .otherwise("ok")
        .alias("verdict"),
        when(terminates, col("reached")).alias("final_id"),
        when(terminates, col("steps").cast("int")).alias("hops"),
    )


def cluster_products(products: DataFrame) -> DataFrame:
    """Cluster products that are connected by normalised URL, canonical link, or brand and product code."""
    url_key = array(urls.normalize(col("url")))
    code_key = array(match_key("brand"), match_key("product_code"))
    complete_keys = F.filter(
        array(url_key, code_key), lambda parts: forall(parts, isnotnull)
    )
    match_keys = materialize(
        products.select("id", explode(complete_keys).alias("trait"))
    )
    # Link products that share a match key to the group's minimum id to avoid generating all pairs.
    representatives = (
        match_keys.groupBy("trait")
        .agg(F.min("id").alias("other"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    match_edges = lookup(match_keys, representatives, "trait").select("id", "other")
    canonical_edges = (
        _get_canonical_links(products).dropna().withColumnRenamed("next", "other")
    )

    components = connected_components(match_edges.unionByName(canonical_edges))
    members = products.join(components, "id", "left").select(
        "id",
        coalesce("component", "id").alias("cluster_id"),
        urls.host("url").alias("host"),
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), count_distinct("host").alias("shops")
    )
    return lookup(members.drop("host"), clusters, "cluster_id")
