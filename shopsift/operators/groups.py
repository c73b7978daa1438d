"""Skew-tolerant joins and per-key aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# Row limit for broadcasting a narrow table of a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_columns = ", ".join(name for name in rows.columns if name not in keys)
    latest_row = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _row"
    )
    return rows.groupBy(*keys).agg(latest_row).selectExpr(*keys, "_row.*")


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a table with few rows per key. The join is null-safe.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing relies on the join's partitioning. Joining on a struct of the keys guarantees both. Spark still
    broadcasts the table if it is small enough. Deduplicate first: duplicate rows compress too well to
    trigger skew detection.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_struct = f"struct({', '.join(join_keys)})"
    keyed_table = table.selectExpr(
        f"{key_struct} AS _key",
        *(name for name in table.columns if name not in join_keys),
    )
    return rows.join(keyed_table, expr(f"{key_struct} = _key"), how).drop("_key")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table of fixed-width rows if it is within ``MAX_BROADCAST_ROWS``."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter wide rows to the keys in ``keys_df``, using a broadcast semi join on key hashes to avoid a shuffle.

    Hash collisions may leave false positives, and nothing is filtered if there are too many keys to broadcast,
    so the caller must still perform an exact join.
    """
    if keys_df.count() > MAX_BROADCAST_ROWS:
        return rows
    hashes = broadcast(keys_df.select(xxhash64(key).alias("_wanted")))
    return rows.join(hashes, xxhash64(key) == col("_wanted"), "left_semi")
