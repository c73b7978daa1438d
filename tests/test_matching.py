"""Tests for product name matching, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

from shopsift.operators import matching
from tests.bruteforce.graphs import find_name_matches
from tests.helpers import collect_dicts, table


def make_products_df(spark, names, shops):
    rows = (
        {"name": name, "url": f"https://shop{i % shops}.example/{i}"}
        for i, name in enumerate(names)
    )
    return table(spark, "products", *rows)


def assert_nearly_all_found(products_df):
    expected = find_name_matches(collect_dicts(products_df))
    matches = collect_dicts(matching.match_names(products_df))
    assert (
        len({match["id"] for match in matches}) == len(matches) >= 0.95 * len(expected)
    )
    assert all(
        expected[match["id"]][match["match_id"]] == match["similarity"]
        for match in matches
    )


def test_matches_names_of_varying_length_near_similarity_threshold(spark):
    rng = random.Random(7)
    names = ["", "!?", "Đèn bàn", "BA\N{COMBINING GRAVE ACCENT}N, đèn"]
    for size in [*range(1, 50)] * 2:
        words = [f"w{i}" for i in rng.sample(range(150), size)]
        names += [
            " ".join(
                rng.sample(words, size - rng.randint(0, size // 3)) + [f"u{size}"] * i
            )
            for i in range(3)
        ]
    assert_nearly_all_found(make_products_df(spark, names, shops=2))


def test_finds_rare_match_among_many_candidates(spark, monkeypatch):
    monkeypatch.setattr(matching, "PORTION_GROWTH", 4)
    rng = random.Random(8)
    names = [" ".join(rng.sample("abcdefghijklmnopqr", 9)) for _ in range(400)]
    assert_nearly_all_found(make_products_df(spark, names, shops=3))


def test_similar_names_below_threshold_produce_no_candidate_pairs(spark, monkeypatch):
    monkeypatch.delattr(matching, "_best_partners")
    names = [f"Steel desk fan model {i}" for i in range(2000)]
    assert matching.match_names(make_products_df(spark, names, shops=50)).isEmpty()


def test_long_names_from_small_vocabulary_produce_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(9)
    pair_counts = []
    original_best_partners = matching._best_partners

    def count_candidate_pairs(probe_df, candidates_df, threshold):
        pair_counts.append(probe_df.join(candidates_df, "kind").count())
        return original_best_partners(probe_df, candidates_df, threshold)

    monkeypatch.setattr(matching, "_best_partners", count_candidate_pairs)
    names = [" ".join(f"w{i}" for i in rng.sample(range(500), 24)) for _ in range(4000)]
    assert (
        matching.match_names(make_products_df(spark, names, shops=50)).isEmpty()
        and sum(pair_counts) < 100
    )


def measure_max_join_size(monkeypatch, products_df):
    row_counts, original_lookup = [], matching.lookup

    def lookup_spy(*args):
        joined_df = original_lookup(*args)
        if "their_words" in joined_df.columns:
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(matching, "lookup", lookup_spy)
    assert_nearly_all_found(products_df)
    return max(row_counts)


def test_names_sharing_only_frequent_words_avoid_quadratic_join(spark, monkeypatch):
    names = [
        f"Tall steel desk fan a{i // 2} b{i % 500} c{i % 499}" for i in range(1000)
    ]
    names += [f"{name} new" for name in names[:20]]
    assert measure_max_join_size(
        monkeypatch, make_products_df(spark, names, shops=len(names))
    ) < 100 * len(names)


def test_variants_match_across_shops_without_same_shop_comparisons(spark, monkeypatch):
    base_name = "Tall steel desk fan with timer and remote control"
    variants = [
        {"name": f"{base_name} {i}", "url": f"https://big.example/{i}"}
        for i in range(600)
    ]
    products_df = table(
        spark,
        "products",
        *variants,
        {"name": f"{base_name} new", "url": "https://small.example/fan"},
    )
    assert measure_max_join_size(monkeypatch, products_df) < 100 * len(variants)


def test_name_tokens_are_not_materialized_per_band(spark, monkeypatch):
    row_counts = []
    original_materialize = matching.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "words" in materialized_df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    names = [
        f"Fan a{i} b{i} c{i} {suffix}" for i in range(20) for suffix in ("", "new")
    ]
    assert_nearly_all_found(make_products_df(spark, names, shops=2))
    assert max(row_counts) <= len(names)
