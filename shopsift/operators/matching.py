"""Match products across shops by the Jaccard similarity of the words in their names.

Every match is verified exactly. The false negative rate is about 1% for products whose only match lies right at the
threshold. Several techniques avoid an all-pairs comparison:

* Deduplication: products with the same words are searched for once, and match each other if their shops differ.
* MinHash LSH: only names that collide in a band become candidates. Band rows hold only numbers, and words are
  joined back for candidates only.
* Overlap bound: only words that also occur in other names can be shared. The bound is checked per block of names
  (the ``kind`` column), so large groups of superficially similar names generate no pairs.
* Early termination: any one match is enough. A name is first compared with a small batch of a block, and moves on to
  larger batches only while it is unmatched.
* Prefix filtering: frequent words create large blocks. In those, a name is compared only with names that share one
  of its rarest words, as every true match does. Pairs are evaluated in the join and never shuffled.
"""

from __future__ import annotations

import math
import unicodedata
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    count,
    equal_null,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shopsift.functions import urls
from shopsift.functions.text import words
from shopsift.operators.groups import lookup, union_all
from shopsift.sources.scratch import materialize

# For a pair right at the threshold: the minimum collision probability per band, and the maximum probability of no collision.
BAND_COLLISION_PROBABILITY = 0.1
FALSE_NEGATIVE_RATE = 0.01
PORTION_GROWTH = 16


def match_names(
    products: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Match each product to one on another host, if any, whose name has a Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    name_words = sort_array(words(_normalize_nfc("name"))).alias("words")
    offers = materialize(
        products.select("id", urls.host("url").alias("host"), name_words)
    ).filter("size(words) > 0")
    offer = struct("host", "id")
    names = offers.groupBy("words").agg(
        F.min(offer).alias("one"), F.max(offer).alias("other")
    )
    # The shop is null for names that occur in multiple shops.
    names = names.withColumn("shop", expr("if(one.host = other.host, one.host, NULL)"))
    names = materialize(names.withColumn("name_id", monotonically_increasing_id()))

    exact_matches = names.filter("shop IS NULL").select(
        "words", "one", "other", lit(1.0).alias("similarity")
    )
    matches = union_all(
        [
            exact_matches,
            *_find_similar_names(_filter_candidate_names(names, threshold), threshold),
        ]
    )
    match_id = "if(one.host != host, one.id, other.id) AS match_id"
    return lookup(offers, matches, "words").selectExpr("id", match_id, "similarity")


def _normalize_nfc(column: str) -> Column:
    """Normalise text to Unicode NFC. Uses a UDF because Spark has no built-in equivalent."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text or "") for text in texts.to_pylist()],
            pa.string(),
        )

    return arrow_udf(normalize_batch, "string")(make_valid_utf8(column))


def _filter_candidate_names(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep names that could match, adding their word count (``size``), maximum overlap (``share``) and ``rarest`` words.

    A match can lack only a limited number of words, so the rarest word a pair shares is in the ``rarest`` prefix of both.
    """
    name_words = names.selectExpr("name_id", "explode(words) AS word")
    shared_words = lookup(
        name_words, name_words.groupBy("word").count().filter("count > 1"), "word"
    )
    ranked_words = shared_words.groupBy("name_id").agg(
        expr("sort_array(collect_list(struct(count, word))).word AS rarest")
    )
    with_sizes = names.join(ranked_words, "name_id").withColumns(
        {"size": size("words"), "share": size("rarest")}
    )
    candidates = with_sizes.filter(
        _is_similar(col("share"), col("size") + col("share"), threshold)
    )
    max_missing = f"(share * {threshold.denominator} - size * {threshold.numerator}) div {threshold.denominator}"
    return materialize(
        candidates.withColumn(
            "rarest", expr(f"slice(rarest, 1, int({max_missing}) + 1)")
        )
    )


def _explode_signatures(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per name and band with its ``name_id``, hashed ``shop`` and blocking key ``kind``.

    The key is a struct of ``signature``, ``size`` and ``share``. Most signatures occur in only one shop. Those
    cannot produce a match and are dropped.
    """
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE)
        / math.log1p(-(float(threshold) ** _compute_band_size(threshold)))
    )
    banded = names.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
    banded = banded.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    min_hashes = (
        f"array_min(transform(hashes, h -> xxhash64(h, band, {seed})))"
        for seed in range(_compute_band_size(threshold))
    )
    signature = f"xxhash64({', '.join(min_hashes)}) AS signature"
    shop_hash = "if(shop IS NULL, NULL, xxhash64(shop)) AS shop"
    signatures = materialize(
        banded.selectExpr("name_id", shop_hash, "size", "share", signature)
    )
    is_cross_shop = expr(
        "min(shop) != max(shop) OR count(shop) BETWEEN 1 AND count(*) - 1 AS is_mixed"
    )
    cross_shop_signatures = materialize(
        signatures.groupBy("signature").agg(is_cross_shop).filter("is_mixed")
    )
    block_members = signatures.join(cross_shop_signatures, "signature", "left_semi")
    return materialize(
        block_members.selectExpr(
            "name_id", "shop", "struct(signature, size, share) AS kind"
        )
    )


def _compute_band_size(threshold: Fraction) -> int:
    """Return the largest band size (minimum 1) at which a pair at the threshold meets ``BAND_COLLISION_PROBABILITY``."""
    return max(1, math.floor(math.log(BAND_COLLISION_PROBABILITY, threshold)))


def _find_similar_names(names: DataFrame, threshold: Fraction) -> list[DataFrame]:
    """Match single-shop names in batches, returning ``words``, the matched offers ``one`` and ``other``, and ``similarity``."""
    block_members = _explode_signatures(names, threshold)
    single_shop = expr(
        "if(count(shop) = count(*) AND min(shop) = max(shop), min(shop), NULL) AS shop"
    )
    blocks = materialize(
        block_members.groupBy("kind").agg(count("*").alias("names"), single_shop)
    )
    unmatched = lookup(
        block_members.filter("shop IS NOT NULL"),
        _find_candidate_block_pairs(blocks, threshold),
        "kind",
    )
    unmatched = unmatched.selectExpr(
        "their_kind AS kind", "their_names AS names", "name_id"
    )
    hash_bucket = pmod(xxhash64("kind", "one.id"), col("names"))

    batch_matches: list[DataFrame] = []
    start, stop = 0, PORTION_GROWTH
    while not (
        unmatched := materialize(unmatched.filter(col("names") > start))
    ).isEmpty():
        candidates = lookup(
            block_members.drop("shop"),
            unmatched.select("kind", "names").distinct(),
            "kind",
        )
        # The first batch is small enough to compare without prefix filtering.
        prefix_word = (explode("rarest") if start else lit("")).alias("word")
        batch = (
            candidates.join(names, "name_id")
            .filter(hash_bucket.between(start, stop - 1))
            .select("*", prefix_word)
        )
        batch_matches.append(
            materialize(
                _best_partners(
                    unmatched.join(names, "name_id").select("*", prefix_word),
                    batch,
                    threshold,
                )
            )
        )
        unmatched = unmatched.join(batch_matches[-1], "name_id", "left_anti")
        start, stop = stop, stop * PORTION_GROWTH
    return [matches.drop("name_id") for matches in batch_matches]


def _find_candidate_block_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of blocks with the same signature whose names could match. Each signature has few blocks."""
    other_blocks = blocks.toDF("their_kind", "their_names", "their_shop")
    pairs = blocks.join(
        other_blocks,
        expr(
            "kind.signature = their_kind.signature AND (shop = their_shop) IS NOT TRUE"
        ),
    )
    total_size = col("kind.size") + col("their_kind.size")
    candidate_pairs = pairs.filter(
        _is_similar(least("kind.share", "their_kind.share"), total_size, threshold)
    )
    return candidate_pairs.select("kind", "their_kind", "their_names")


def _is_similar(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _best_partners(
    seeking: DataFrame, portion: DataFrame, threshold: Fraction
) -> DataFrame:
    overlap = size(array_intersect("words", "their_words"))
    total_size = size("words") + size("their_words")
    matches = _generate_candidate_pairs(seeking, portion).filter(
        ~equal_null("shop", "seeker") & _is_similar(overlap, total_size, threshold)
    )
    best_match = F.max(
        struct((overlap / (total_size - overlap)).alias("similarity"), "one", "other")
    )
    return (
        matches.groupBy("name_id", "words")
        .agg(best_match.alias("best"))
        .select("name_id", "words", "best.*")
    )


def _generate_candidate_pairs(seeking: DataFrame, portion: DataFrame) -> DataFrame:
    """Join unmatched names to candidates on ``kind`` and ``word``, skipping same-shop pairs for a key's dominant shop."""
    join_keys = ["kind", "word"]
    shop_counts = (
        portion.filter(col("names") > PORTION_GROWTH)
        .dropna(subset="shop")
        .groupBy(*join_keys, "shop")
        .count()
    )
    dominant_shop = expr("max(struct(count, shop)).shop AS main_shop")
    dominant_shops = materialize(
        shop_counts.filter(col("count") > PORTION_GROWTH // 2)
        .groupBy(*join_keys)
        .agg(dominant_shop)
    )
    queries = seeking.selectExpr(*join_keys, "name_id", "words", "shop AS seeker")
    candidates = portion.selectExpr(
        *join_keys, "words AS their_words", "shop", "one", "other"
    )
    if dominant_shops.isEmpty():
        return lookup(queries, candidates, join_keys)
    queries = lookup(queries, dominant_shops, join_keys, "left").selectExpr(
        *queries.columns, "seeker <=> main_shop AS for_main"
    )
    routing_key = "explode(if(shop != main_shop OR shop IS NULL, array(false, true), array(false))) AS for_main"
    candidates = lookup(candidates, dominant_shops, join_keys, "left").selectExpr(
        *candidates.columns, routing_key
    )
    return lookup(queries, candidates, [*join_keys, "for_main"])
