"""Graph algorithms as iterative joins. Each iteration is checkpointed, so losing an executor costs one iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from shopsift.operators.groups import lookup, union_all
from shopsift.session import get_shuffle_partitions
from shopsift.sources.scratch import IterationCheckpointer, materialize

# Number of pointer jumps between checkpoints.
_JUMPS_PER_ITERATION = 3


def breadth_first_search(
    seeds: DataFrame, links: DataFrame, max_steps: int
) -> DataFrame:
    """Return each site's URLs within ``max_steps`` links of its seeds, with the shortest distance as ``steps``.

    ``seeds`` has ``site_id``, ``url`` and ``via``; ``links`` also has the ``source`` URL. If several links
    reach a URL at the shortest distance, the minimum ``via`` is kept.
    """
    levels = [materialize(seeds.withColumn("steps", lit(0)))]
    while len(levels) <= max_steps and not levels[-1].isEmpty():
        frontier = levels[-1].selectExpr("site_id", "url AS source")
        outgoing_links = lookup(links, frontier, ["site_id", "source"], "left_semi")
        reached = outgoing_links.groupBy("site_id", "url").agg(
            F.min("via").alias("via")
        )
        unvisited = reached.join(union_all(levels), ["site_id", "url"], "left_anti")
        levels.append(materialize(unvisited.withColumn("steps", lit(len(levels)))))
    return union_all(levels)


def follow_pointers(
    nodes: DataFrame, with_path: bool = False, close_loops: bool = False
) -> DataFrame:
    """Follow each node's ``next`` (another row's ``id``, or null) to the end by pointer jumping, in O(log n) iterations.

    Returns ``id``, ``ends`` (whether the walk terminates), ``reached`` (its last node), ``steps`` and ``least``
    (the minimum id visited after the start). ``with_path`` adds the ``path`` of visited ids. With
    ``close_loops``, non-terminating walks continue until they have traversed their entire cycle.
    """
    next_id = col("next")
    walks = materialize(
        nodes.select(
            "id",
            isnull(next_id).alias("ends"),
            coalesce(next_id, "id").alias("reached"),
            isnotnull(next_id).cast("bigint").alias("steps"),
            next_id.alias("least"),
            *([array_compact(array(next_id)).alias("path")] if with_path else []),
        )
    )
    finished: list[DataFrame] = []
    active_count = walks.filter(~col("ends")).count()
    walk_length = 1
    while active_count:
        known_walks = union_all([*finished, walks])
        finished.append(walks.filter("ends"))
        walks = walks.filter(~col("ends"))
        for _ in range(_JUMPS_PER_ITERATION):
            walks = _jump_pointers(walks, known_walks)
        walks = materialize(walks)
        walk_length = walk_length * (_JUMPS_PER_ITERATION + 1)
        previous_count = active_count
        active_count = walks.filter(~col("ends")).count()
        # Terminating walks have every length up to the maximum, so if none finished in this iteration, none will.
        if active_count == previous_count and (
            walk_length >= active_count or not close_loops
        ):
            break
    return union_all([*finished, walks])


def _jump_pointers(walks: DataFrame, known_walks: DataFrame) -> DataFrame:
    """Extend each walk with the known walk that starts at its last node."""
    continuations = known_walks.select(
        col("id").alias("reached"), struct("*").alias("onward")
    )
    return lookup(walks, continuations, "reached").select(
        "id",
        "onward.ends",
        "onward.reached",
        (col("steps") + col("onward.steps")).alias("steps"),
        least("least", "onward.least").alias("least"),
        *(
            [concat("path", "onward.path").alias("path")]
            if "path" in walks.columns
            else []
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum connected id), given edges between ``id`` and ``other``.

    The minimum node of each component is omitted. Each pass attaches every node to its minimum neighbour
    and contracts the resulting trees to their roots, so even a huge component's cost scales with its edge count.
    """
    roots_by_pass: list[DataFrame] = []
    while True:
        oriented_edges = edges.select(
            greatest("id", "other").alias("id"), least("id", "other").alias("other")
        )
        edges = materialize(oriented_edges.filter(col("id") != col("other")).distinct())
        if edges.isEmpty():
            break
        endpoints = union_all([edges, edges.select(col("other").alias("id"))])
        walks = follow_pointers(
            endpoints.groupBy("id").agg(F.min("other").alias("next"))
        )
        roots = walks.filter(col("steps") > 0).select(
            "id", col("reached").alias("component")
        )
        edges = _relabel_with_components(
            _relabel_with_components(edges, "id", roots), "other", roots
        )
        roots_by_pass.append(roots)
    components = (
        roots_by_pass.pop()
        if roots_by_pass
        else edges.withColumnRenamed("other", "component")
    )
    for roots in reversed(roots_by_pass):
        components = materialize(
            _relabel_with_components(roots, "component", components).unionByName(
                components
            )
        )
    return components


def _relabel_with_components(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    root_lookup = roots.select(col("id").alias(column), col("component").alias("_root"))
    return (
        lookup(df, root_lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def page_rank(nodes: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes`` (``id`` and a ``targets`` array). Scores sum to 1.

    Each score is the sum of incoming link contributions plus a uniform base score that covers random jumps
    and dangling nodes. The base score is the rank mass left after all contributions, divided evenly.
    """
    node_count = max(nodes.count(), 1)
    # Cache the links partitioned and sorted by the join key, so no iteration shuffles or sorts them again.
    adjacency = nodes.filter("size(targets) > 0").select("id", "targets")
    adjacency = (
        adjacency.repartition(get_shuffle_partitions(nodes.sparkSession), "id")
        .sortWithinPartitions("id")
        .persist()
    )

    def add_scores(df: DataFrame, inflows: DataFrame) -> DataFrame:
        base_score = inflows.selectExpr(
            f"(1 - coalesce(sum(inflow), 0)) / {node_count}"
        ).scalar()
        return df.join(inflows, "id", "left").withColumn(
            "score", zeroifnull("inflow") + base_score
        )

    try:
        inflows, checkpointer = nodes.selectExpr("id", "0D AS inflow").limit(
            0
        ), IterationCheckpointer(nodes.sparkSession)
        for _ in range(iterations):
            contributions = add_scores(adjacency, inflows).selectExpr(
                "score / size(targets) AS flow", "explode(targets) AS id"
            )
            inflows = checkpointer.advance(
                contributions.groupBy("id").agg(
                    (damping * F.sum("flow")).alias("inflow")
                )
            )
    finally:
        adjacency.unpersist()
    return add_scores(nodes, inflows).drop("inflow")
