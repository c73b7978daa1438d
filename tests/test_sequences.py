"""Tests comparing skew-aware window operations, which split hot keys, with native Spark windows."""

from __future__ import annotations

import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from shopsift.operators import sequences
from shopsift.operators.sequences import SkewAwareWindow
from tests.bruteforce import group_by
from tests.helpers import collect_dicts, settings, collect_tuples

pytestmark = pytest.mark.usefixtures("split_hot_keys")


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    keys = [rng.choice([0, 0, None, rng.randrange(900)]) for _ in range(3000)]
    values = [rng.choice([None, rng.randrange(-999, 999)]) for _ in keys]
    return spark.createDataFrame(
        pa.table({"key": keys, "place": rng.sample(range(3000), 3000), "value": values})
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_scans_match_native_windows(rows, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    native_exprs = {
        "previous": lag(value).over(window),
        "following": lead(value).over(window),
        "total_before": zeroifnull(F.sum(value).over(preceding)),
        "total_after": zeroifnull(F.sum(value).over(following)),
        "least_before": F.min(value).over(preceding),
        "least_after": F.min(value).over(following),
    }
    result = SkewAwareWindow.of(rows, keys, ["place"]).scan(
        **{name: getattr(sequences, name)(value) for name in native_exprs}
    )
    assert collect_tuples(result.rows) == collect_tuples(rows.withColumns(native_exprs))


def test_hot_key_is_split_across_partitions(spark, rows):
    with settings(
        spark, {sequences.HOT_KEY_SETTING: "1000", "spark.sql.shuffle.partitions": "32"}
    ):
        numbered_df = sequences.with_row_number(
            rows, ["key"], ["place"], "number"
        ).withColumn("task", spark_partition_id())
        hot_key_rows = group_by(collect_dicts(numbered_df), "key")[0]
    assert sorted(row["number"] for row in hot_key_rows) == list(
        range(1, len(hot_key_rows) + 1)
    )
    assert (
        max(map(len, group_by(hot_key_rows, "task").values())) < len(hot_key_rows) / 4
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_take_first_n_per_key_matches_row_number_filter(rows, count):
    numbered_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("place"))
    )
    expected = collect_tuples(numbered_df.filter(col("number") <= count))
    assert (
        collect_tuples(
            sequences.take_first_n_per_key(rows, ["key"], ["place"], count, "number")
        )
        == expected
    )


def test_weighted_medians_are_exact(rows):
    values_df = rows.dropna(subset="value").withColumn("value", col("value") % 40)
    flagged_df = sequences.flag_median_rows(
        values_df.groupBy("key", "value").count(), ["key"], ["value"], col("count")
    )
    medians = dict(
        collect_tuples(flagged_df.filter("is_middle").groupBy("key").avg("value"))
    )
    groups = group_by(collect_dicts(values_df), "key")
    assert medians == {
        key: statistics.median(row["value"] for row in group)
        for key, group in groups.items()
    }
