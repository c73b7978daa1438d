"""Tests for hierarchical token budget allocation and the sampling that fills each quota."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from shopsift.llm import queries
from shopsift.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from tests.helpers import collect_tuples
from tests.llm.corpus import documents, read_rows, with_clashing_columns


def make_documents_df(spark, token_counts):
    """Create ten-token documents that add up to the given token count for each language and source."""
    paths = [
        path
        for path, num_tokens in token_counts.items()
        for _ in range(num_tokens // 10)
    ]
    return documents(
        spark, [(doc_id, "word " * 10, *path) for doc_id, path in enumerate(paths)]
    )


def reference_quotas(leaf_capacities, config, budget, depth=0):
    """Compute quotas by water-filling: allocate by weight, cap each node at its capacity and redistribute the excess."""
    weights = (config.domain_weights, config.lang_weights, config.source_weights)[depth]
    capacities, allocations = Counter(), {}
    for path, capacity in leaf_capacities.items():
        capacities[path[depth]] += capacity
    while capacities:
        level = Fraction(budget - sum(allocations.values())) / sum(
            weights.get(name, 1) for name in capacities
        )
        saturated = [
            name
            for name in capacities
            if capacities[name] < level * weights.get(name, 1)
        ]
        allocations |= {
            name: min(capacities.pop(name), level * weights.get(name, 1))
            for name in saturated or list(capacities)
        }
    quotas = {}
    for name, allocation in allocations.items():
        subtree = {
            path: capacity
            for path, capacity in leaf_capacities.items()
            if path[depth] == name
        }
        quotas |= (
            reference_quotas(subtree, config, allocation, depth + 1)
            if depth < 2
            else dict.fromkeys(subtree, allocation)
        )
    return quotas


@pytest.mark.parametrize(
    ("tokens", "quotas"),
    [
        (80, {"a": 10, "b": 10, "c": 20, "d": 40}),
        (400, {"a": 10, "b": 90, "c": 100, "d": 200}),
        (800, {"a": 10, "b": 100, "c": 290, "d": 400}),
        (1200, {"a": 10, "b": 100, "c": 300, "d": 790}),
        (10**15, {"a": 10, "b": 100, "c": 300, "d": 1000}),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, tokens, quotas
):
    docs_df = make_documents_df(
        spark, {("en", "a"): 10, ("en", "b"): 100, ("fr", "c"): 300, ("en", "d"): 1000}
    )
    plan_df = plan_mixture(
        docs_df, MixtureConfig({"books": ["a", "b", "c"]}, tokens=tokens)
    )
    assert dict(collect_tuples(plan_df, "source", "quota")) == quotas


def test_selects_shortest_prefix_across_epochs_that_fills_each_leaf_quota(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "w " * rng.randint(1, 60),
            rng.choice("xxy"),
            rng.choice("aaaaaaaaaabbbccd"),
        )
        for doc_id in range(1500)
    ]
    docs_df = documents(spark, rows)
    config = MixtureConfig(
        {"rare": ["c", "d"]}, source_weights={"a": 4}, max_epochs=3, seed=5
    )
    plan_df = plan_mixture(docs_df, config)
    remaining_quotas = {
        (lang, source): quota
        for lang, source, quota in collect_tuples(plan_df, "lang", "source", "quota")
    }
    assert sum(remaining_quotas.values()) == sum(len(row[1].split()) for row in rows)

    candidates = collect_tuples(
        mix_sources(docs_df, replace(config, corpus_share=3)),
        "epoch",
        "draw",
        "row.doc_id",
    )
    expected = []
    for epoch, _, doc_id in candidates:
        if remaining_quotas[rows[doc_id][2:]] > 0:
            remaining_quotas[rows[doc_id][2:]] -= len(rows[doc_id][1].split())
            expected.append((epoch, doc_id))
    assert len(candidates) == 3 * len(rows) and [row[2] for row in candidates[:20]] != [
        row[2] for row in candidates[1500:1520]
    ]
    assert collect_tuples(
        mix_sources(docs_df, config, plan_df), "epoch", "row.doc_id"
    ) == sorted(expected)
    assert collect_tuples(
        mix_sources(docs_df.repartition(5), config), "epoch", "row.doc_id"
    ) == sorted(expected)
    assert collect_tuples(
        mix_sources(docs_df, replace(config, seed=6)), "epoch", "row.doc_id"
    ) != sorted(expected)


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " \n", "en", "a"),
        (3, "x y", None, None),
        (None, "x", "en", "a"),
    ]
    rows += [
        (4, "x", "en", "a"),
        (4, "x", "en", "a"),
        (5, "x " * 500_000, "en", None),
        (6, "x", "en", "unwanted"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    sampled_df = mix_sources(
        docs_df, MixtureConfig(source_weights={"unwanted": 0})
    ).select("row.*")
    assert sampled_df.dtypes == docs_df.dtypes
    assert collect_tuples(sampled_df) == collect_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id IN (3, 4, 5)")
    )
    assert collect_tuples(
        mix_sources(docs_df.filter("doc_id = 4"), MixtureConfig(tokens=1)), "row.doc_id"
    ) == [(4,), (4,)]
    assert (
        mix_sources(docs_df, MixtureConfig(tokens=0)).isEmpty()
        and mix_sources(documents(spark, []), MixtureConfig()).isEmpty()
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})


def test_query_meets_reference_water_filling_quotas(spark, given_tables):
    config = queries.DEFAULT_MIXTURE
    corpus_tokens = Counter()
    sampled_tokens = Counter()
    last_doc_tokens = {}
    domain_by_source = {
        source: domain
        for domain, sources in config.domains.items()
        for source in sources
    }
    for text, lang, source in read_rows(
        given_tables, "documents", "text", "lang", "source"
    ):
        corpus_tokens[
            domain_by_source.get(source, config.other_domain), lang, source
        ] += len(text.encode().split())
    leaf_capacities = {
        path: config.max_epochs * num_tokens
        for path, num_tokens in corpus_tokens.items()
    }
    mixture_df = queries.source_mixture(spark, given_tables)
    for _, _, num_tokens, *path in collect_tuples(
        mixture_df, "epoch", "draw", "n_tokens", "domain", "lang", "source"
    ):
        sampled_tokens[tuple(path)] += num_tokens
        last_doc_tokens[tuple(path)] = num_tokens
    # Allow a tolerance of 3 because each of the three levels rounds to whole tokens.
    for path, quota in reference_quotas(
        leaf_capacities, config, round(config.corpus_share * corpus_tokens.total())
    ).items():
        assert quota - 3 <= sampled_tokens[path] < quota + last_doc_tokens[path] + 3
