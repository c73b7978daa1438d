"""Probabilistic summaries of URL sets: mergeable HyperLogLog sketches and a Bloom filter of known URLs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    shiftright,
    substring_index,
    xxhash64,
)

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 percent.
SKETCH_BITS = 14

# A filter row takes at most 16 bytes, giving 3.2 bytes per URL and a false positive rate under 1 percent.
URLS_PER_WORD = 5
BITS_PER_URL = 6
# Extra words (half a megabyte if all are used) that make false positives very rare for small sets.
SPARE_WORDS = 32_768


def build_daily_url_sketches(logs: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the requested URLs per ``day``."""
    logs_by_day = logs.filter(isnotnull("crawled_at")).groupBy(
        col("crawled_at").cast("date").alias("day")
    )
    return logs_by_day.agg(hll_sketch_agg(xxhash64("url"), SKETCH_BITS).alias("sketch"))


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``urls`` per ``period``: each day, each month, and 'all'."""
    day = col("day").cast("string")
    periods = sketches.withColumn(
        "period", explode(array(day, substring_index(day, "-", 2), lit("all")))
    )
    return periods.groupBy("period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("urls")
    )


def build_url_bloom_filter(known_urls: DataFrame) -> DataFrame:
    """Build a Bloom filter of the ``url`` column as a distributed table of 64-bit words.

    All bits for a URL fall in one word, so a lookup is a single equi-join.
    """
    num_words = known_urls.count() // URLS_PER_WORD + SPARE_WORDS
    bloom_filter = known_urls.groupBy(_word_index(num_words).alias("word_no")).agg(
        bit_or(_bit_mask()).alias("bits")
    )
    return bloom_filter.withColumn("words", lit(num_words).cast("bigint"))


def probe_url_bloom_filter(candidates: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with ``maybe_known``, which may have false positives but no false negatives."""
    first_row = bloom_filter.first()
    probes = (
        candidates.select("url")
        .distinct()
        .withColumn("word_no", _word_index(first_row.words if first_row else 1))
    )
    has_all_bits = col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
    return probes.join(bloom_filter, "word_no", "left").select(
        "url", has_all_bits.alias("maybe_known")
    )


def _word_index(num_words: int) -> Column:
    return pmod(xxhash64("url"), lit(num_words))


def _bit_mask() -> Column:
    """Build the URL's bit mask, using six-bit slices of a second hash as bit positions."""
    second_hash = xxhash64(lit("mask"), "url")
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_URL)
    ]
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
