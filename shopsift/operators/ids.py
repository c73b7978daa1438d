"""Allocate surrogate ids for new rows without a central counter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from shopsift.operators.groups import union_all
from shopsift.session import get_shuffle_partitions
from shopsift.sources.schemas import FOREIGN_KEYS
from shopsift.sources.scratch import materialize

_BUCKETS_PER_TASK = 8
_END, _MIDDLE, _PLENTY = 1 << 63, 1 << 62, 1 << 40


def get_used_ids(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Return a table's ``id`` values and the foreign keys referencing it, so new ids never match orphaned rows."""
    references = [
        (name, column)
        for name, (column, target) in FOREIGN_KEYS.items()
        if target == table
    ]
    id_columns = [
        (name, column)
        for name, column in [(table, "id"), *references]
        if name in tables
    ]
    return union_all(
        tables[name].selectExpr(f"{column} AS id") for name, column in id_columns
    )


def free_ids(used_ids: DataFrame) -> range:
    """Return the range above the maximum used ``id``, or the mid-range gap if imported ids leave too few there."""
    return _get_free_id_range(used_ids.selectExpr(_landmarks("id")).first().id)


def reserve_ids(
    df: DataFrame, key: Sequence[str], **id_requests: tuple[str, DataFrame | range]
) -> tuple[DataFrame, dict[str, range]]:
    """Add a column per request with the first of each row's new consecutive ids, and return the remaining ranges too.

    ``key`` uniquely identifies a row. Each request pairs a SQL expression for the number of ids a row needs with
    either a free id range or a DataFrame of used ``id`` values. Rows are hashed into buckets that are numbered
    independently. Each bucket gets a block of the :func:`free_ids` sized for the largest bucket, so ids cannot
    collide and no single task has to number all rows.
    """
    key_columns = ", ".join(key)
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    window_spec = (
        f"(PARTITION BY _lane ORDER BY {key_columns} ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = [
        f"sum({count}) OVER {window_spec} AS _{name}"
        for name, (count, _) in id_requests.items()
    ]
    bucketed = materialize(
        df.selectExpr(
            "*", f"pmod(xxhash64({key_columns}), {num_buckets}) AS _lane"
        ).selectExpr("*", *running_totals)
    )

    used_ids = {
        name: ids.selectExpr(f"id AS {name}")
        for name, (_, ids) in id_requests.items()
        if not isinstance(ids, range)
    }
    block_size_exprs = [f"coalesce(max(_{name}), 0) AS _{name}" for name in id_requests]
    totals_and_ids = union_all(
        [bucketed.select(*(f"_{name}" for name in id_requests)), *used_ids.values()]
    )
    stats = totals_and_ids.selectExpr(
        *block_size_exprs, *map(_landmarks, used_ids)
    ).first()

    first_id_exprs, remaining_ids = [], {}
    for name, (count, ids) in id_requests.items():
        free_range = _get_free_id_range(stats[name]) if name in used_ids else ids
        block_size = stats[f"_{name}"]
        if free_range.start + num_buckets * block_size > free_range.stop:
            raise OverflowError(f"too few ids are left for {name}")
        first_id_exprs.append(
            f"{free_range.start}L + _lane * {block_size} + (_{name} - {count}) AS {name}"
        )
        remaining_ids[name] = free_range[num_buckets * block_size :]
    return bucketed.selectExpr(*df.columns, *first_id_exprs), remaining_ids


def _landmarks(name: str) -> str:
    max_below = f"max(if({name} < {_MIDDLE}, {name}, 0))"
    min_above = f"min(if({name} < {_MIDDLE}, NULL, {name}))"
    return f"struct(coalesce(max({name}), 0) AS greatest, {max_below} AS below_middle, {min_above} AS above_middle) AS {name}"


def _get_free_id_range(id_bounds: Row) -> range:
    if _END - id_bounds.greatest >= _PLENTY:
        return range(id_bounds.greatest + 1, _END)
    return range(id_bounds.below_middle + 1, id_bounds.above_middle)
