"""Tests for SetSketch registers and near-duplicate clustering."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopsift.llm import near_dedup, queries
from shopsift.llm.near_dedup import (
    JACCARD_ESTIMATE_TOLERANCE,
    drop_near_duplicates,
    find_near_copies,
    shingle_hashes,
)
from shopsift.llm.set_sketch import (
    NUM_REGISTERS,
    estimate_jaccard,
    merge_sketches,
    build_sketches,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    make_text_batch,
    documents,
    reference_near_duplicates,
    generate_prose,
    read_rows,
    shingles,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "one Two"),
        (6, "ONE\ttwo "),
        (7, "one two three"),
        (8, "É a"),
    ],
    *[
        (9, "é a"),
        (10, "one two"),
        (11, generate_prose(1)),
        (11, generate_prose(1)),
        (12, generate_prose(1) + " more"),
        (None, generate_prose(1)),
    ],
    *[
        (13, generate_prose(2)),
        (14, generate_prose(2) + " more"),
        (14, generate_prose(3)),
        (15, generate_prose(3) + " more"),
        (-(2**63), generate_prose(4)),
    ],
    *[
        (2**63 - 1, generate_prose(4) + " more"),
        (20, generate_prose(5, 300_000)),
        (21, generate_prose(5, 270_000)),
    ],
    *[(22, "la " * 9), (23, "la " * 5)],
]


def assert_matches_reference(spark, rows):
    expected = reference_near_duplicates(rows)
    assert_same_rows(
        find_near_copies(with_clashing_columns(documents(spark, rows))), expected
    )
    return {row["doc_id"]: row["component_id"] for row in expected}


def words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_sketches_are_mergeable_and_batch_independent():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    sketches = build_sketches(elements, np.array([1, 0, 999, 2000]))
    assert not sketches[1].any() and sketches[0].all()
    assert (build_sketches(elements[1:1000], np.array([999]))[0] == sketches[2]).all()
    assert (
        merge_sketches(merge_sketches(sketches[0], sketches[2]), sketches[3])
        == build_sketches(elements[::-1], np.array([3000]))[0]
    ).all()


@pytest.mark.parametrize(
    ("size", "other_size", "overlap"),
    [(3, 4, 3), (350, 350, 300), (100, 300, 80), (50, 50, 0)],
)
def test_registers_match_independently_and_jaccard_estimate_is_within_tolerance(
    size, other_size, overlap
):
    union_size = size + other_size - overlap
    num_pairs = 1000
    elements = np.random.default_rng(1).integers(
        0, 2**64, (num_pairs, union_size), np.uint64
    )
    jaccard = overlap / union_size
    sizes = np.full(num_pairs, size)
    other_sizes = np.full(num_pairs, other_size)
    sketches = build_sketches(elements[:, :size].ravel(), sizes)
    other_sketches = build_sketches(elements[:, -other_size:].ravel(), other_sizes)
    match_rates = (sketches == other_sketches).mean(axis=1)
    estimates = estimate_jaccard(sketches, other_sketches, sizes, other_sizes)
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.005)
    assert match_rates.std() == pytest.approx(
        (jaccard * (1 - jaccard) / NUM_REGISTERS) ** 0.5, abs=0.004
    )
    assert (
        estimates.mean() == pytest.approx(jaccard, abs=0.01)
        and estimates.std() <= match_rates.std() + 0.001
    )
    assert np.abs(estimates - jaccard).max() < JACCARD_ESTIMATE_TOLERANCE


def test_shingle_set_sizes_match_reference():
    texts = [text for _, text in EDGE_CASE_ROWS]
    assert shingle_hashes(make_text_batch(*texts), 5)[1].tolist() == [
        len(shingles(text)) for text in texts
    ]


def test_similarity_threshold_is_exact_and_clustering_is_transitive(spark):
    rows = [
        (1, words("a", 0, 104)),
        (2, words("a", 0, 79)),
        (3, words("b", 0, 104)),
        (4, words("b", 0, 78)),
    ]
    rows += [(50 - step, words("c", 10 * step, 10 * step + 104)) for step in range(30)]
    component_ids = assert_matches_reference(spark, rows)
    assert [component_ids[doc_id] for doc_id in (2, 4, 50)] == [1, 4, 21]


def test_finds_pairs_that_do_not_match_bucket_representative(spark):
    # In every bucket of the high-ID pair, one of the many low-ID variants comes first and matches neither document.
    rows = [
        (doc_id, f"{words('a', 0, 84)} {words(f'own{doc_id}-', 0, 30)}")
        for doc_id in range(200)
    ]
    component_ids = assert_matches_reference(
        spark, rows + [(900, words("a", 0, 85)), (901, words("a", 0, 84) + " end")]
    )
    assert component_ids[901] == 900 and len(set(component_ids.values())) == 201


def test_clusters_near_similarity_threshold_match_reference(spark):
    rng, rows = random.Random(3), []
    for doc_id in rng.sample(range(10_000), 700):
        tokens = generate_prose(doc_id % 7, 120).split()
        for _ in range(rng.randint(1, 5)):
            tokens[rng.randrange(len(tokens))] = rng.choice(["x", "y", str(doc_id)])
        rows.append((doc_id, " ".join(tokens)))
    assert_matches_reference(spark, rows)


def test_candidate_pair_count_is_bounded_for_boilerplate_and_large_clusters(
    spark, monkeypatch
):
    pair_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_links(pairs_df, *args),
    )
    rows = [
        (doc_id, f"{generate_prose(-1, 70)} {words(f'own{doc_id}-', 0, 30)}")
        for doc_id in range(1500)
    ]
    rows += [
        (doc_id, f"{generate_prose(-2, 200)} {doc_id}") for doc_id in range(2000, 3500)
    ]
    assert find_near_copies(documents(spark, rows)).filter("kept").count() == 1501
    assert sum(pair_counts) <= 32 * len(rows)


def test_handles_edge_case_rows(spark):
    component_ids = assert_matches_reference(spark, EDGE_CASE_ROWS)
    assert [component_ids[doc_id] for doc_id in (2, 6, 9, 10, 15, 21, 23, None)] == [
        2,
        5,
        9,
        10,
        13,
        20,
        22,
        None,
    ]
    assert assert_matches_reference(spark, []) == {}


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS[:14]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df) == collect_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (6, 12)").distinct()
    )


def test_query_matches_all_pairs_reference(spark, large_tables):
    expected = reference_near_duplicates(
        read_rows(large_tables, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_copies(spark, large_tables), expected)
