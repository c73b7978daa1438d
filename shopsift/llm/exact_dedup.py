"""Skew-aware exact deduplication using only DataFrame functions.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The ID to keep for each
confirmed heavy hitter is broadcast, so its duplicates are resolved without a shuffle. All other digests are
shuffled, and none of them accounts for more than a ``support`` fraction of the rows.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null text is
treated as empty. The row with the smallest ``doc_id`` is kept, with null IDs sorting last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    regexp_replace,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from shopsift.llm.frames import spread, row_as_struct
from shopsift.session import get_shuffle_partitions
from shopsift.sources.scratch import materialize

MIN_SUPPORT = 1e-4
# Matches whitespace other than a single space. Skipping single spaces avoids nearly all replacements.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized text."""
    return unhex(
        sha2(
            regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "),
            256,
        )
    )


def find_heavy_hitters(
    digests_df: DataFrame, support: float = MIN_SUPPORT
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for duplicated digests exceeding a ``support`` fraction of rows.

    The broadcast size is bounded: there are fewer than ``1 / support`` such digests, and Spark's minimum support is 0.0001.
    """
    keyed_df = digests_df.withColumn("key", xxhash64("digest"))
    # freqItems is Spark's Misra-Gries aggregate: it has no false negatives but may return false positives.
    summary_df = keyed_df.coalesce(
        get_shuffle_partitions(digests_df.sparkSession)
    ).stat.freqItems(["key"], support)
    candidates_df = broadcast(summary_df.select(explode("key_freqItems").alias("key")))
    grouped = keyed_df.join(candidates_df, "key", "left_semi").groupBy("digest")
    counts_df = grouped.agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return materialize(
        counts_df.filter(col("group_size") > max(1.0, support * digests_df.count()))
    )


def find_exact_duplicates(docs: DataFrame, support: float = MIN_SUPPORT) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` for each row of ``docs``.

    Identical input rows are each counted and returned with the same values. Other columns are ignored, and empty
    input produces empty output.
    """
    digests_df = _compute_digests(docs)
    heavy_hitters_df = broadcast(find_heavy_hitters(digests_df, support))
    digest_window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    resolved_df = digests_df.join(heavy_hitters_df, "digest").unionByName(infrequent_df)
    return resolved_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(docs: DataFrame, support: float = MIN_SUPPORT) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per text, preserving all columns regardless of their names.

    Ties on text and ID are broken by a hash of the full row.
    """
    heavy_hitters_df = broadcast(find_heavy_hitters(_compute_digests(docs), support))
    df = spread(docs).select(
        row_as_struct(), "doc_id", text_digest("text").alias("digest")
    )
    df = df.join(heavy_hitters_df, "digest", "left")
    candidates_df = df.filter(
        isnull("group_size") | col("doc_id").eqNullSafe(col("keep_id"))
    )
    dedup_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("doc_id"), xxhash64(col("row").cast("string"))
    )
    return (
        candidates_df.withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        spread(docs).select("doc_id", text_digest("text").alias("digest"))
    )
