"""DataFrame steps that several operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shopsift.operators.groups import lookup
from shopsift.session import estimate_size_in_bytes
from shopsift.sources.scratch import scratch_path, scratch_scope, write_and_read_back

# How many of the largest groups are broadcast. Any other group then holds less than this fraction of the rows.
HOT_GROUPS = 10_000
_BYTES_PER_CORE = 4 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def spread(rows: DataFrame) -> DataFrame:
    """Deal a table over all cores if it is too small for its files to be split that far. Others stay where they are."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_in_bytes(rows) < cores * _BYTES_PER_CORE
    return (
        rows.repartition(cores) if is_small and len(rows.inputFiles()) < cores else rows
    )


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows to the shared scratch folder and go on from there, having Spark free the shuffles behind them.

    Otherwise those files stay on the executors' disks until some later garbage collection.
    """
    settings = rows.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP_KEY)
    settings.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return write_and_read_back(
            rows, path or scratch_path(rows.sparkSession, "step")
        )
    finally:
        settings.set(_SHUFFLE_CLEANUP_KEY, before)


def frees_its_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator store its result, and then free all the tables that it stored on the way."""

    @wraps(operator)
    def scoped(docs: DataFrame, *arguments: Any, **options: Any) -> DataFrame:
        path = scratch_path(docs.sparkSession, operator.__name__)
        with scratch_scope(docs.sparkSession):
            return stored(operator(docs, *arguments, **options), path)

    return scoped


def row_as_struct() -> Column:
    """All input columns as the one struct ``row``, where their names cannot clash with an operator's own."""
    return struct("*").alias("row")


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt: str, how: str = "inner"
) -> DataFrame:
    """Give each row the columns of its group, however large that is. ``how`` is inner or left.

    ``groups`` is a stored table with one narrow row per ``key`` and the ``group_size``. The ``HOT_GROUPS`` largest
    are broadcast, and their rows pass through the shuffle scattered by the column ``salt``.
    """
    details = struct(*(name for name in groups.columns if name != key))
    hot = (
        groups.orderBy(desc("group_size"), key)
        .limit(HOT_GROUPS)
        .select(key, details.alias("_hot"))
    )
    marked = rows.join(broadcast(hot), key, "left")
    marked = marked.withColumn(
        "_salt", when(isnull("_hot"), 0).otherwise(F.hash(salt).bitwiseOR(1))
    )
    joined = lookup(
        marked,
        groups.select(key, lit(0).alias("_salt"), details.alias("_cold")),
        [key, "_salt"],
        "left",
    )
    joined = joined.withColumn("_group", coalesce("_hot", "_cold"))
    return (joined.filter(isnotnull("_group")) if how == "inner" else joined).select(
        *rows.columns, "_group.*"
    )
