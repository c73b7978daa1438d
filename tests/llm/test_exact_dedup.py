"""Tests for exact deduplication on both the broadcast and shuffle paths."""

from __future__ import annotations

import pytest

from shopsift.llm import queries
from shopsift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    text_digest,
)
from tests.helpers import assert_same_rows, run_sql, collect_tuples
from tests.llm.corpus import documents, with_clashing_columns

LONG_TEXT = "word " * 600_000
ROWS = [
    *[
        (1, "a b"),
        (2, "a \t\r\n b"),
        (3, "a\vb"),
        (4, " a b"),
        (5, "A b"),
        (6, "a\xa0b"),
        (None, "a b"),
    ],
    *[
        (8, ""),
        (7, None),
        (9, " "),
        (10, "\n\f"),
        (11, "twice"),
        (11, "twice"),
        (None, "alone"),
    ],
    *[(12, LONG_TEXT), (13, LONG_TEXT + " "), (14, LONG_TEXT + "x")],
]
# Support thresholds at which all, one and none of the duplicated texts are heavy hitters, respectively.
SUPPORTS = [1e-4, 0.2, 1.0]


@pytest.mark.parametrize("support", SUPPORTS)
def test_broadcast_and_shuffle_paths_agree_on_edge_cases(spark, support):
    result_df = find_exact_duplicates(
        with_clashing_columns(documents(spark, ROWS)), support
    )
    groups = {1: [None, 1, 2, 3], 7: [7, 8], 9: [9, 10], 11: [11, 11], 12: [12, 13]}
    groups |= {doc_id: [doc_id] for doc_id in (None, 4, 5, 6, 14)}
    expected = [
        {
            "doc_id": doc_id,
            "keep_id": keep_id,
            "group_size": len(group),
            "kept": doc_id == keep_id,
        }
        for keep_id, group in groups.items()
        for doc_id in group
    ]
    assert_same_rows(result_df.drop("digest"), expected)


@pytest.mark.parametrize("support", SUPPORTS)
def test_keeps_one_complete_row_per_text(spark, support):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df, support)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df) == collect_tuples(
        docs_df.filter("doc_id NOT IN (2, 3, 8, 10, 13) OR text = 'alone'").distinct()
    )


def test_heavy_hitters_include_only_frequent_digests(spark):
    text_expr = "CASE WHEN id % 3 = 1 THEN 'hot' WHEN id % 30 = 2 THEN 'warm' ELSE string(id div 10) END AS text"
    digests_df = (
        spark.range(0, 30_000, 1, 7)
        .selectExpr("id AS doc_id", text_expr)
        .withColumn("digest", text_digest("text"))
    )
    assert collect_tuples(
        find_heavy_hitters(digests_df, 0.01), "keep_id", "group_size"
    ) == [(1, 10_000), (2, 1000)]


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, given_tables):
    expected = run_sql(given_tables, queries.get_query_sql("exact_copies"))
    assert_same_rows(queries.exact_copies(spark, given_tables), expected)
