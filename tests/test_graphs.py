"""Tests for graph algorithms on worst-case inputs: long chains, cycles and large star graphs."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from shopsift.operators import duplicates, graphs, hierarchy
from shopsift.queries import links as link_queries
from tests.bruteforce import graphs as brute_force
from tests.helpers import assert_same_rows, table, collect_tuples


def test_resolves_canonical_chains_of_any_length(spark):
    chain = [
        {"url": f"/{i}", "canonical_url": f"/{max(i - 1, 1)}"} for i in range(1, 301)
    ]
    broken_links = {
        "/a": "/b",
        "/b": "/a",
        "/into-loop": "/a",
        "/lost": "/nowhere",
        "/to-lost": "/lost",
    }
    products_df = table(
        spark,
        "products",
        *chain,
        *(
            {"url": url, "canonical_url": target}
            for url, target in broken_links.items()
        ),
    )
    assert collect_tuples(duplicates.resolve_canonical_chains(products_df)) == [
        *((i, "ok", 1, i - 1) for i in range(1, 301)),
        *((i, "loop", None, None) for i in (301, 302, 303)),
        (304, "dangling", 304, 0),
        (305, "dangling", 304, 1),
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 900)),
        (950, 950),
        (960, 961),
        (961, 960),
    ]
    actual = dict(
        collect_tuples(
            graphs.connected_components(
                spark.createDataFrame(edges, "id long, other long")
            )
        )
    )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_members_of_a_cycle_share_one_subtree(spark):
    parents = {1: 2, 2: 3, 3: 1, 4: 3, 5: 5, 6: 99, 7: 6, 8: None}
    categories_df = table(
        spark, "categories", *({"parent_id": parent} for parent in parents.values())
    )
    product_rows = [
        (4, " Acme", 10.0),
        (1, "ACME", 30.0),
        (7, "", None),
        (99, "Lost", 1.0),
    ]
    products_df = table(
        spark,
        "products",
        *(
            dict(zip(("category_id", "brand", "price_regular"), row))
            for row in product_rows
        ),
    )
    assert collect_tuples(
        hierarchy.roll_up_categories(categories_df, products_df),
        "id",
        "subtree_size",
        "brands",
        "mean_price",
    ) == [
        *((category_id, 4, 1, 20) for category_id in (1, 2, 3)),
        (4, 1, 1, 10),
        (5, 1, 0, None),
        (6, 2, 0, None),
        (7, 1, 0, None),
        (8, 1, 0, None),
    ]
    assert collect_tuples(
        hierarchy.build_category_tree(categories_df), "id", "verdict", "id_path"
    ) == [
        *((category_id, "cycle", None) for category_id in (1, 2, 3, 4, 5)),
        (6, "orphan", [6]),
        (7, "orphan", [6, 7]),
        (8, "ok", [8]),
    ]


@pytest.mark.parametrize("name", ["frontier_expand", "discover_subcategories"])
@pytest.mark.parametrize("limit", [0, 1, 50])
def test_depth_limits(spark, small_tables, name, limit):
    expected = getattr(brute_force, name)(small_tables, limit)
    assert_same_rows(getattr(link_queries, name)(spark, small_tables, limit), expected)
