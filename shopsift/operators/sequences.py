"""Skew-aware window functions.

A standard window sorts all rows of a key in one task. Here, rows with hot keys are first range-partitioned
into blocks. Window functions run within each block, and cross-block state (an adjacent value, a sum, a
minimum) comes from a summary table with one row per block. The result is identical to that of a
standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    every,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shopsift.session import estimate_size_in_bytes, get_shuffle_partitions
from shopsift.sources.scratch import materialize

HOT_KEY_SETTING = "spark.shopsift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 500
# Assumed minimum row size, used to skip sampling tables that are too small to contain a hot key.
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Scan:
    """A window computation over the rows preceding or following each row."""

    value: Column
    over: Callable[[Column, WindowSpec, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _coalesce_across_blocks(own_block: Column, other_blocks: Column) -> Column:
    return coalesce(own_block, other_blocks)["value"]


def _sum_across_blocks(own_block: Column, other_blocks: Column) -> Column:
    return coalesce(own_block, lit(0)) + coalesce(other_blocks, lit(0))


def previous(value: Column) -> Scan:
    """Build a lag scan: the previous row's value, or null for a key's first row."""
    return Scan(
        struct(value.alias("value")),
        lambda v, asc, _: lag(v).over(asc),
        max_by,
        _coalesce_across_blocks,
    )


def following(value: Column) -> Scan:
    """Build a lead scan: the next row's value, or null for a key's last row."""
    return Scan(
        struct(value.alias("value")),
        lambda v, asc, _: lead(v).over(asc),
        min_by,
        _coalesce_across_blocks,
    )


def total_before(value: Column) -> Scan:
    """Build a scan for the sum of all preceding rows, or 0 if there are none."""
    return Scan(
        value,
        lambda v, asc, _: F.sum(v).over(_preceding_rows_frame(asc)),
        lambda v, _: F.sum(v),
        _sum_across_blocks,
    )


def total_after(value: Column) -> Scan:
    """Build a scan for the sum of all following rows, or 0 if there are none."""
    return Scan(
        value,
        lambda v, _, desc: F.sum(v).over(_preceding_rows_frame(desc)),
        lambda v, _: F.sum(v),
        _sum_across_blocks,
    )


def least_before(value: Column) -> Scan:
    """Build a scan for the minimum of all preceding rows."""
    return Scan(
        value,
        lambda v, asc, _: F.min(v).over(_preceding_rows_frame(asc)),
        lambda v, _: F.min(v),
        least,
    )


def least_after(value: Column) -> Scan:
    """Build a scan for the minimum of all following rows."""
    return Scan(
        value,
        lambda v, _, desc: F.min(v).over(_preceding_rows_frame(desc)),
        lambda v, _: F.min(v),
        least,
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """An ordered window that splits hot keys across tasks. Chained scans share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column]
    _is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> SkewAwareWindow:
        """Partition by ``keys`` and sort ascending, nulls first. ``order_by`` must be unique within each key.

        The input is read more than once, so materialize it first if it is expensive to compute.
        """
        order_cols = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        if not keys:
            return cls(
                _range_partition_into_blocks(df, order_cols), keys, order_cols, True
            )
        hot_key_hashes = _find_hot_key_hashes(df, keys)
        if not hot_key_hashes:
            return cls(df, keys, order_cols, False)
        is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
        blocks = _range_partition_into_blocks(
            df.filter(is_hot_key), [*keys, *order_cols]
        )
        return cls(
            df.filter(~is_hot_key).withColumn("_block", lit(-1)).unionByName(blocks),
            keys,
            order_cols,
            True,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added by all scans so far."""
        return self._rows.drop("_block")

    def scan(self, **scans: Scan) -> SkewAwareWindow:
        """Add one column per scan."""
        partition_cols = [*self._keys, "_block"] if self._is_split else self._keys
        windows = _build_bidirectional_windows(partition_cols, self._order)
        df = self._rows
        if self._is_split:
            # Safe to broadcast: one row per hot key and block, fewer than twice the number of shuffle partitions.
            cross_block_state = broadcast(self._from_other_blocks(scans))
            df = df.join(
                cross_block_state, struct(*partition_cols) == col("_group"), "left"
            )
        columns = {
            name: scan.combine(
                scan.over(scan.value, *windows),
                col("_carried")[name] if self._is_split else lit(None),
            )
            for name, scan in scans.items()
        }
        return replace(self, _rows=df.withColumns(columns).drop("_group", "_carried"))

    def _from_other_blocks(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute cross-block state by running the scans over one summary row per block."""
        sort_key = struct(*self._order)
        summaries = (
            self._rows.filter(col("_block") >= 0)
            .groupBy(*self._keys, "_block")
            .agg(
                *[
                    scan.summarise(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        windows = _build_bidirectional_windows(self._keys, [col("_block")])
        cross_block_state = struct(
            *[
                scan.over(col(name), *windows).alias(name)
                for name, scan in scans.items()
            ]
        )
        return summaries.select(
            struct(*self._keys, "_block").alias("_group"),
            cross_block_state.alias("_carried"),
        )


def _build_bidirectional_windows(
    partition_cols: Sequence[str], order_by: Sequence[Column]
) -> tuple[WindowSpec, WindowSpec]:
    """Return ascending and descending windows. The latter avoids Spark's quadratic unbounded-following frames."""
    window = Window.partitionBy(*partition_cols)
    return window.orderBy(*order_by), window.orderBy(
        *[column.desc() for column in order_by]
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of up to n of the largest hot keys, where n is the number of shuffle partitions.

    A key outside the n largest holds at most 1/n of the rows. Sizes are estimates, which affect only load
    balancing, never the result.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if estimate_size_in_bytes(df) < threshold * _BYTES_PER_ROW:
        return []
    fraction = _SAMPLES_PER_HOT_KEY / max(threshold, _SAMPLES_PER_HOT_KEY)
    key_counts = (
        df.sample(fraction, seed=0).groupBy(xxhash64(*keys).alias("key_hash")).count()
    )
    hot_keys = key_counts.filter(col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return [row.key_hash for row in hot_keys.take(get_shuffle_partitions(spark))]


def _range_partition_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into blocks. Boundaries are sampled, so the result is materialized to keep them stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add a row number within each key, or a global row number if ``keys`` is empty."""
    numbered = (
        SkewAwareWindow.of(df, keys, order_by).scan(**{name: total_before(lit(1))}).rows
    )
    return numbered.withColumn(name, col(name) + start)


def take_first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the group limit in each task before the shuffle.
        ranked = df.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(materialize(df), keys, order_by, name)
    return ranked.filter(col(name) <= n).withColumn(name, col(name).cast("int"))


def flag_median_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``is_middle``, true for the one or two rows of each key whose mean is its exact median.

    ``weight`` is each row's frequency. Spark's ``median`` would hold all of a key's values in one task's memory.
    """
    ranked = (
        SkewAwareWindow.of(df, keys, order_by)
        .scan(_below=total_before(weight), _above=total_after(weight))
        .rows
    )
    return ranked.withColumn(
        "is_middle", F.abs(col("_below") - col("_above")) <= weight
    ).drop("_below", "_above")


def compute_state_periods(
    df: DataFrame, key: str, time: str, row_id: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` into one row per period (gaps and islands).

    Returns the key, the state columns, a 1-based ``spell_no``, ``first_id``, ``started_at``, ``last_seen_at``, the
    row count ``rows``, and ``ended_at``, which is the start of the next period or null.
    """
    is_period_start = ~struct(*state_cols).eqNullSafe(col("old_state"))
    numbered = (
        SkewAwareWindow.of(
            df.select(key, time, row_id, *state_cols), [key], [time, row_id]
        )
        .scan(old_state=previous(struct(*state_cols)), next_time=following(col(time)))
        .scan(earlier_spells=total_before(is_period_start.cast("int")))
        .rows.withColumn(
            "spell_no", col("earlier_spells") + is_period_start.cast("int")
        )
    )
    return numbered.groupBy(key, "spell_no", *state_cols).agg(
        F.max(when(is_period_start, col(row_id))).alias("first_id"),
        F.min(time).alias("started_at"),
        F.max(time).alias("last_seen_at"),
        when(every(isnotnull("next_time")), F.max("next_time")).alias("ended_at"),
        count("*").alias("rows"),
    )
