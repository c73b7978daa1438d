"""Tests comparing each named query with its SQL or brute-force reference, on provided and edge-case tables."""

from __future__ import annotations

import pytest

from shopsift.queries import get_named_queries, get_sql_statements
from tests.bruteforce import crawl, graphs, pages, upkeep, urls
from tests.bruteforce.dom import document
from tests.helpers import assert_same_rows, load, run_sql

QUERIES = get_named_queries()
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (urls, pages, crawl, graphs, upkeep)
    for name in QUERIES
    if hasattr(module, name)
}
# These queries have no single correct result, so their tests check properties instead.
OPEN_ENDED_QUERIES = {
    "approx_distinct_urls",
    "approx_latency_quantiles",
    "approx_visited_filter",
    "estimate_price",
    "induce_selectors",
    "match_product_names",
    "predict_department",
    "predict_page_type",
}


def test_all_queries_have_test_coverage():
    assert (
        QUERIES.keys()
        == get_sql_statements().keys() | BRUTE_FORCE.keys() | OPEN_ENDED_QUERIES
    )


@pytest.mark.parametrize("name", get_sql_statements())
def test_query_matches_sql(rows_of, data_dir, name):
    assert_same_rows(rows_of(name), run_sql(data_dir, get_sql_statements()[name]))


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(rows_of, data_dir, name):
    rows = rows_of(name)
    ids = [row["id"] for row in rows if "id" in row]
    assert None not in ids and len(set(ids)) == len(ids)
    if name == "refresh_catalog":
        existing_urls = {product["url"] for product in load(data_dir, "products")}
        rows = [
            row if row["url"] in existing_urls else {**row, "id": None} for row in rows
        ]
    # Subcategories reference generated IDs, so the category tree comparison includes IDs.
    actual = rows if name == "crawl_category_tree" else map(without_free_choices, rows)
    assert_same_rows(actual, BRUTE_FORCE[name](data_dir))


def without_free_choices(row):
    """Null out generated IDs, which are arbitrary, then validate and drop HTML fields, whose serialization may vary."""
    if row.get("is_new") or (row.get("action") == "inserted" and "id" in row):
        row["id"] = None
    if "outer_html" in row:
        assert (
            pages.describe(document(row.pop("outer_html")).inside()[0]).items()
            <= row.items()
        )
    if "full_desc_html" in row and "fetch_id" in row:
        markup = row.pop("full_desc_html")
        assert "full_desc_text" not in row or row["full_desc_text"] == (
            markup and document(markup).text()
        )
    return row


def test_name_matching_has_high_recall_and_no_false_positives(rows_of, data_dir):
    expected = graphs.find_name_matches(load(data_dir, "products"))
    matches = rows_of("match_product_names")
    assert (
        len({match["id"] for match in matches})
        == len(matches)
        >= len(expected) - max(0.05 * len(expected), 2)
    )
    assert all(
        expected[match["id"]][match["match_id"]] == match["similarity"]
        for match in matches
    )
