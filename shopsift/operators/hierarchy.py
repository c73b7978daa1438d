"""Operators for the category hierarchy, which may be arbitrarily deep and contain orphans and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    reverse,
    sort_array,
    struct,
    try_divide,
    when,
)

from shopsift.functions.products import PATH_SEPARATOR, selling_price
from shopsift.functions.text import match_key
from shopsift.operators.graphs import follow_pointers
from shopsift.operators.groups import lookup
from shopsift.sources.scratch import materialize


def _get_parent_links(categories: DataFrame) -> DataFrame:
    """Return each category's ``id`` and ``next`` (the parent id, or null if the parent does not exist)."""
    parents = categories.select(col("id").alias("parent_id"), col("id").alias("next"))
    return lookup(
        categories.select("id", "parent_id"), parents, "parent_id", "left"
    ).select("id", "next")


def build_category_tree(categories: DataFrame) -> DataFrame:
    """Compute each category's root, depth, id path, child count and verdict (ok, orphan or cycle)."""
    walks = follow_pointers(_get_parent_links(categories), with_path=True)
    root_flags = categories.select(
        col("id").alias("reached"), isnull("parent_id").alias("is_root")
    )
    child_counts = (
        categories.filter(col("parent_id") != col("id"))
        .groupBy(col("parent_id").alias("id"))
        .count()
    )
    terminates = col("ends")
    return lookup(walks.join(child_counts, "id", "left"), root_flags, "reached").select(
        "id",
        when(~terminates, "cycle")
        .when(col("is_root"), "ok")
        .otherwise("orphan")
        .alias("verdict"),
        when(terminates, col("reached")).alias("root_id"),
        when(terminates, col("steps").cast("int")).alias("depth"),
        when(terminates, concat(reverse("path"), array("id"))).alias("id_path"),
        coalesce("count", lit(0)).alias("children"),
    )


def build_category_paths(categories: DataFrame) -> DataFrame:
    """Return ``id`` and ``path`` (the names joined from the root down) for each category that has a root."""
    rooted = build_category_tree(categories).filter("verdict = 'ok'")
    ancestors = rooted.selectExpr("id", "posexplode(id_path) AS (step, ancestor_id)")
    named_ancestors = lookup(
        ancestors, categories.selectExpr("id AS ancestor_id", "name"), "ancestor_id"
    )
    names = sort_array(collect_list(struct("step", "name")))["name"]
    return named_ancestors.groupBy("id").agg(
        array_join(names, PATH_SEPARATOR).alias("path")
    )


def roll_up_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate product, brand and price statistics over each category and its descendants.

    Products are pre-aggregated to one row per category and brand before being rolled up to the ancestors.
    """
    forest = _break_cycles(_get_parent_links(categories))
    ancestors = follow_pointers(forest, with_path=True).select(
        "id", concat(array("id"), "path").alias("owners")
    )
    price = selling_price()
    direct_stats = products.groupBy(
        col("category_id").alias("id"), match_key("brand").alias("brand")
    ).agg(
        count("*").alias("products"),
        count(price).alias("prices"),
        F.sum(price).alias("total"),
        F.min(price).alias("least"),
        F.max(price).alias("greatest"),
    )
    contributions = lookup(direct_stats, ancestors, "id").unionByName(
        ancestors.withColumn("size", lit(1)), allowMissingColumns=True
    )
    subtree_stats = (
        contributions.withColumn("owner", explode("owners"))
        .groupBy("owner")
        .agg(
            F.sum("size").alias("subtree_size"),
            coalesce(F.sum("products"), lit(0)).alias("all_products"),
            count_distinct("brand").alias("brands"),
            F.min("least").alias("min_price"),
            try_divide(F.sum("total"), F.sum("prices")).alias("mean_price"),
            F.max("greatest").alias("max_price"),
        )
    )
    direct_counts = direct_stats.groupBy("id").agg(
        F.sum("products").alias("own_products")
    )
    return (
        lookup(forest.join(direct_counts, "id", "left"), subtree_stats, "owner")
        .fillna(0, "own_products")
        .select(
            "id",
            "subtree_size",
            "own_products",
            "all_products",
            "brands",
            "min_price",
            "mean_price",
            "max_price",
        )
    )


def _break_cycles(links: DataFrame) -> DataFrame:
    """Convert each cycle to a tree rooted at its minimum id, returning ``id``, ``next`` and ``owner``.

    All members of a cycle have that root as their ``owner``, so they share its subtree.
    """
    cyclic_walks = follow_pointers(links, close_loops=True).filter(~col("ends"))
    # Non-terminating walks all have the same length, so the nodes they reach are exactly the cycle members.
    cycle_members = cyclic_walks.join(
        cyclic_walks.select(col("reached").alias("id")).distinct(), "id", "left_semi"
    )
    min_id = col("least")
    return materialize(
        links.join(cycle_members.select("id", "least"), "id", "left").select(
            "id",
            when(isnull(min_id), col("next"))
            .when(min_id != col("id"), min_id)
            .alias("next"),
            coalesce(min_id, "id").alias("owner"),
        )
    )
