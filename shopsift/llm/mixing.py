"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions.

The corpus is a tree of domains, languages and sources. The token budget is allocated top-down, with each parent's
tokens split among its children by weight. A node's quota is capped at its subtree's capacity, so a source's
shortfall is redistributed first to other sources in its language, then to other languages in its domain, and
finally to other domains.

Each leaf is an unbounded sequence of epochs, each a new seeded permutation of its documents. The mixture samples the
shortest prefix of that sequence that meets the leaf's quota. Only the prefix cutoff is computed, by building a
histogram and sorting one of its bins, which avoids sorting an entire leaf or shuffling any text.

A token is a run of characters other than ASCII whitespace. Null and blank texts have no tokens and are never sampled.
A null language or source is treated as ''. Duplicate rows all count, and are included or excluded together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    md5,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    to_json,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from shopsift.llm.frames import frees_its_steps, spread, row_as_struct
from shopsift.llm.texts import WORD_PATTERN
from shopsift.operators.groups import broadcast_if_small, lookup
from shopsift.sources.scratch import materialize

HIERARCHY_LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of a mixture. Weights are relative among siblings and default to 1.

    ``domains`` maps each domain to its sources; unlisted sources belong to ``other_domain``. The budget is ``tokens``
    if set, otherwise the ``corpus_share`` fraction of all tokens. A document is sampled at most ``max_epochs`` times.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    other_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain(
            self.domain_weights.values(),
            self.lang_weights.values(),
            self.source_weights.values(),
        )
        if min(self.tokens or 0, self.corpus_share, self.max_epochs, *weights) < 0:
            raise ValueError("weights, budgets and epochs must not be negative")

    def domain(self, source: Column) -> Column:
        """Map a source to its domain."""
        source_to_domain = {
            name: domain for domain, sources in self.domains.items() for name in sources
        }
        return _lookup_or_default(source_to_domain, source, self.other_domain)

    def weight(self, level: str) -> Column:
        """Look up the weight of the node named in column ``level``."""
        weights = {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]
        return _lookup_or_default(
            {name: float(weight) for name, weight in weights.items()}, col(level), 1.0
        )


def token_count(text: Column | str) -> Column:
    """Count the tokens that a text contributes to a mixture."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


@frees_its_steps
def plan_mixture(docs: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Return one row per leaf (``domain``, ``lang``, ``source``) with its ``documents``, ``tokens`` and ``quota``.

    Quotas sum to the budget or the total capacity, whichever is smaller. Each leaf contributes ``full_epochs``
    complete epochs plus a partial epoch up to the cutoff ``last_draw``, which is null if no partial epoch is needed.
    """
    token_counts_df = _assign_leaves(spread(docs), recipe).select(
        *HIERARCHY_LEVELS, "leaf", "identity", token_count("row.text").alias("size")
    )
    token_counts_df = materialize(token_counts_df)
    leaves_df = token_counts_df.groupBy(*HIERARCHY_LEVELS, "leaf").agg(
        count("*").alias("documents"), F.sum("size").alias("tokens")
    )
    leaves_df = _allocate_quotas(materialize(leaves_df), recipe)
    leaves_df = materialize(
        leaves_df.withColumn("full_epochs", expr("quota div tokens"))
    )
    return leaves_df.join(
        _find_sampling_cutoffs(token_counts_df, leaves_df, recipe.seed), "leaf", "left"
    )


def mix_sources(
    docs: DataFrame, recipe: MixtureConfig, plan_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per sampled document per epoch, with ``row`` (a struct of all input columns, regardless of
    name), ``domain``, ``epoch`` (0-based) and ``draw`` (the sort key within the epoch).

    A leaf overshoots its quota by less than the token count of its last document. Empty input produces empty output.
    """
    plan_df = plan_mixture(docs, recipe) if plan_df is None else plan_df
    df = lookup(
        _assign_leaves(docs, recipe),
        broadcast_if_small(plan_df.select("leaf", "full_epochs", "last_draw")),
        "leaf",
    )
    in_partial_epoch = coalesce(
        _sampling_hash(recipe.seed, "full_epochs") <= col("last_draw"), lit(False)
    )
    df = df.withColumn(
        "times", col("full_epochs") + in_partial_epoch.cast("int")
    ).filter("times > 0")
    df = df.withColumn("epoch", explode(sequence(lit(0), col("times") - 1)))
    return df.select(
        "row", "domain", "epoch", _sampling_hash(recipe.seed, "epoch").alias("draw")
    )


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return lit(default)
    return coalesce(
        try_element_at(create_map(*map(lit, chain(*mapping.items()))), key),
        lit(default),
    )


def _assign_leaves(docs: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Filter to rows with tokens and add each row's hierarchy path and a fixed-width ``leaf`` key."""
    lang, source = (
        coalesce(col(name).cast("string"), lit("")) for name in ("lang", "source")
    )
    path_cols = [
        recipe.domain(source).alias("domain"),
        lang.alias("lang"),
        source.alias("source"),
    ]
    df = docs.filter(col("text").rlike(WORD_PATTERN))
    df = df.select(
        row_as_struct(), *path_cols, xxhash64("doc_id", "text").alias("identity")
    )
    return df.withColumn("leaf", unhex(md5(to_json(array(*HIERARCHY_LEVELS)))))


def _sampling_hash(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed).cast("bigint"), epoch_col, "identity")


def _allocate_quotas(leaves_df: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Aggregate each subtree's token capacity, then allocate the budget top-down, one level at a time."""
    has_positive_weights = least(*map(recipe.weight, HIERARCHY_LEVELS)) > 0
    leaves_df = leaves_df.withColumn(
        "supply",
        when(has_positive_weights, col("tokens") * recipe.max_epochs).otherwise(0),
    )
    budget = recipe.tokens
    if budget is None:
        budget = round(
            recipe.corpus_share * (leaves_df.agg(F.sum("tokens")).first()[0] or 0)
        )

    def sum_capacity(path_cols: list[str]) -> DataFrame:
        return leaves_df.groupBy(*path_cols).agg(F.sum("supply").alias("supply"))

    nodes_df = _split_parent_budget(
        sum_capacity(HIERARCHY_LEVELS[:1]).withColumn(
            "budget", lit(budget).cast("bigint")
        ),
        HIERARCHY_LEVELS[:1],
        recipe,
    )
    for path_cols, children_df in (
        (HIERARCHY_LEVELS[:2], sum_capacity(HIERARCHY_LEVELS[:2])),
        (HIERARCHY_LEVELS, leaves_df),
    ):
        parents_df = nodes_df.select(*path_cols[:-1], col("quota").alias("budget"))
        nodes_df = _split_parent_budget(
            children_df.join(parents_df, path_cols[:-1]), path_cols, recipe
        )
    return nodes_df.drop("supply")


def _split_parent_budget(
    nodes_df: DataFrame, path_cols: list[str], recipe: MixtureConfig
) -> DataFrame:
    """Split each parent's ``budget`` into an integer ``quota`` per child using water-filling."""
    *parent_cols, node_col = path_cols
    capacity = col("supply")
    weight = col("weight")
    budget = col("budget")
    share = col("share")
    sibling_window = Window.partitionBy(*parent_cols)
    capacity_asc_window = sibling_window.orderBy(try_divide(capacity, weight), node_col)
    # Compute tokens per unit weight assuming only the preceding siblings are saturated. The maximum is the water level.
    remaining_budget = budget - F.sum(capacity).over(capacity_asc_window) + capacity
    capacity_desc_window = sibling_window.orderBy(
        try_divide(capacity, weight).desc(), desc(node_col)
    )
    shares_df = nodes_df.withColumn("weight", recipe.weight(node_col))
    shares_df = shares_df.withColumn(
        "level", try_divide(remaining_budget, F.sum(weight).over(capacity_desc_window))
    )
    shares_df = shares_df.withColumn(
        "share", least(capacity, weight * F.max("level").over(sibling_window))
    )
    # Distribute the tokens left after rounding down using the largest remainder method.
    has_capacity = floor(share) < capacity
    remainder_rank = row_number().over(
        sibling_window.orderBy(
            has_capacity.desc(), (share - floor(share)).desc(), node_col
        )
    )
    should_round_up = has_capacity & (
        remainder_rank <= budget - F.sum(floor(share)).over(sibling_window)
    )
    return shares_df.select(
        *nodes_df.drop("budget").columns,
        (floor(share) + should_round_up.cast("int")).alias("quota"),
    )


def _find_sampling_cutoffs(
    token_counts_df: DataFrame, leaves_df: DataFrame, seed: int
) -> DataFrame:
    """Find the ``last_draw`` cutoff that meets the quota of each ``leaf`` with a partial epoch."""
    partial_leaves_df = leaves_df.selectExpr(
        "leaf", "full_epochs", "quota % tokens AS lacking", "documents"
    ).filter("lacking > 0")
    hashed_df = lookup(
        token_counts_df, broadcast_if_small(partial_leaves_df), "leaf"
    ).withColumn("draw", _sampling_hash(seed, "full_epochs"))
    # Use sqrt(n) bins for a leaf with n documents, so each sort below handles only about sqrt(n) rows per leaf.
    hashed_df = hashed_df.withColumn(
        "bin", floor(col("draw") / 2.0**64 * sqrt("documents"))
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        """Return the ``order_col`` value at which each leaf meets its quota, and the tokens still needed before it."""
        totals_df = df.groupBy("leaf", "lacking", order_col).agg(
            F.sum("size").alias("size")
        )
        preceding_tokens = F.sum("size").over(
            Window.partitionBy("leaf").orderBy(order_col)
        ) - col("size")
        totals_df = totals_df.withColumn("lacking", col("lacking") - preceding_tokens)
        return totals_df.filter("lacking BETWEEN 1 AND size").drop("size")

    cutoff_bins_df = broadcast_if_small(materialize(find_cutoff(hashed_df, "bin")))
    candidates_df = lookup(hashed_df.drop("lacking"), cutoff_bins_df, ["leaf", "bin"])
    return find_cutoff(candidates_df, "draw").select(
        "leaf", col("draw").alias("last_draw")
    )
