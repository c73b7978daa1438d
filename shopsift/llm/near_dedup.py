"""Near-duplicate detection with SetSketch.

Texts are split into words on ASCII whitespace, with A to Z lowercased. Each text is represented by its set of
shingles of ``words`` words, or by a single shingle if it has fewer words. Two documents are near-duplicates if the
Jaccard similarity of their sets is at least ``percent``. These pairs are the edges of a graph whose connected
components are the duplicate clusters.

1. Identical sets are merged up front and replaced by one representative.
2. Sets that match on a band of registers share an LSH bucket. With 32 bands of 4, the false negative rate is
   1 in 200,000 at 75 percent similarity, and 1 in 20 million at 80 percent.
3. Each bucket member is compared with the bucket's first member. This connects a cluster of any size with only
   a few comparisons per member.
4. The remaining members of a bucket may still span several components. Their edges are found exactly, without an
   all-pairs comparison: two sets can only match if they share one of their rarest shingles (prefix and positional
   filtering; Xiao, Wang, Lin and Yu, 2008). Bucket sizes therefore need no cap, and neither a common passage nor
   many variants just below the threshold inflate the number of candidate pairs.

Candidate pairs are pre-filtered by a joint likelihood estimate from the registers, then verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    least,
    row_number,
    xxhash64,
)

from shopsift.llm import set_sketch
from shopsift.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from shopsift.llm.frames import (
    frees_its_steps,
    join_groups,
    spread,
    stored,
    row_as_struct,
)
from shopsift.llm.set_sketch import NUM_REGISTERS
from shopsift.llm.texts import TextBatch, map_texts
from shopsift.operators.graphs import connected_components
from shopsift.operators.groups import broadcast_if_small, lookup

# Five standard errors of the estimate. Pairs within this margin below the threshold are still verified exactly.
JACCARD_ESTIMATE_TOLERANCE = 5 * 0.5 / NUM_REGISTERS**0.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, words per shingle and registers per LSH band. Lower thresholds need shorter bands."""

    percent: int = 75
    words: int = 5
    band: int = 4

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Return whether sets of these sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@frees_its_steps
def find_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and a ``kept`` flag for each row.

    Null and blank texts have empty sets and match nothing. Rows with a null id also match nothing and are kept.
    Rows sharing an id count as one document that can match on any of their texts; all of them are returned. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    sketch_col = map_texts(
        lambda texts: _sketch_texts(texts, likeness.words),
        "text",
        "size bigint, sketch binary",
    )
    sketches = stored(
        spread(docs)
        .select(col("doc_id").alias("id"), sketch_col.alias("set"))
        .select("id", "set.*")
    )
    eligible = sketches.filter("id IS NOT NULL AND size > 0")
    classes = stored(
        eligible.groupBy("sketch", "size").agg(
            F.min("id").alias("id"), count("*").alias("group_size")
        )
    )
    duplicate_sketches = classes.filter("group_size > 1").select(
        "sketch", col("id").alias("other"), "group_size"
    )
    exact_edges = join_groups(
        eligible.select("id", "sketch"), duplicate_sketches, "sketch", "id"
    ).select("id", "other")

    members = _bucket_members(classes, likeness.band)
    texts = docs.select(col("doc_id").alias("id"), col("text").cast("binary"))
    texts = stored(_filter_to_members(texts, members).distinct())
    initial_pairs = members.filter("id != first").select(
        "id", col("first").alias("other")
    )
    components = connected_components(
        _links(initial_pairs, classes, texts, likeness).unionByName(exact_edges)
    )

    cross_pairs = _find_cross_component_pairs(
        _with_component(members.filter("id != first AND group_size > 2"), components),
        texts,
        likeness,
    )
    cross_edges = stored(_links(cross_pairs, classes, texts, likeness))
    if not cross_edges.isEmpty():
        components = connected_components(
            components.withColumnRenamed("component", "other").unionByName(cross_edges)
        )
    return _with_component(sketches.select("id", "size"), components).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns regardless of their names.

    Ties between rows with the same id are broken by a hash of the whole row. All rows with a null id are kept.
    """
    id_counts = (
        find_near_copies(docs, likeness)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stored(id_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(row_as_struct(), "doc_id")
    tied_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    window = Window.partitionBy("doc_id").orderBy(xxhash64(col("row").cast("string")))
    deduplicated_rows = tied_rows.withColumn("place", row_number().over(window)).filter(
        "place = 1"
    )
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    return (
        unique_rows.select("row").union(deduplicated_rows.select("row")).select("row.*")
    )


def shingle_hashes(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    texts = texts.ascii_lower()
    words = texts.words()
    counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    padded_offsets = lengths_to_offsets(counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = texts.hashes(
        words.starts, words.ends
    )
    hashes = padded[: padded_offsets[-1]]
    for shift in range(1, shingle_size):
        hashes = (hashes ^ hashes >> 29) * GOLDEN_GAMMA + padded[
            shift : shift + padded_offsets[-1]
        ]
    counts = np.where(counts > shingle_size, counts - shingle_size + 1, counts > 0)
    shingles = hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _sketch_texts(texts: TextBatch, shingle_size: int) -> pa.Array:
    """Return each set's size and sketch: its registers, followed by a 128-bit digest to detect identical sets."""
    shingles, sizes = shingle_hashes(texts, shingle_size)
    checksums = [
        np.diff(
            lengths_to_offsets(mix64(hashes).view(np.int64))[lengths_to_offsets(sizes)]
        )
        for hashes in (shingles, ~shingles)
    ]
    rows = np.hstack(
        [
            set_sketch.build_sketches(shingles, sizes).view(np.uint8),
            np.column_stack(checksums).view(np.uint8),
        ]
    )
    sketches = TextBatch(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    return struct_array(size=sizes, sketch=sketches.to_arrow().cast(pa.binary()))


def _bucket_members(classes: DataFrame, band_size: int) -> DataFrame:
    """Return each ``id`` in a multi-member LSH ``bucket``, with the bucket's ``first`` id and ``group_size``."""
    starts = range(1, 2 * (NUM_REGISTERS - band_size) + 2, 2 * band_size)
    bands = ", ".join(
        f"xxhash64({start}, substring(sketch, {start}, {2 * band_size}))"
        for start in starts
    )
    members = classes.selectExpr("id", f"explode(array({bands})) AS bucket")
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("first"), count("*").alias("group_size")
    )
    return stored(
        join_groups(members, stored(buckets.filter("group_size > 1")), "bucket", "id")
    )


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(stored(members.select("id").distinct())), "id", "left_semi"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(df, components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _links(
    pairs: DataFrame, classes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (``id``, ``other``) that pass both the estimated and the exact Jaccard check."""

    def join_both_sides(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        other_df = lookup_df.toDF(
            *(
                "other" if name == "id" else f"other_{name}"
                for name in lookup_df.columns
            )
        )
        return lookup(lookup(df, other_df, "other"), lookup_df, "id")

    @arrow_udf("double")
    def estimate_similarity(
        first: pa.Array, second: pa.Array, first_size: pa.Array, second_size: pa.Array
    ) -> pa.Array:
        registers = (
            TextBatch.of(side)
            .data.view("<u2")
            .reshape(len(side), -1)[:, :NUM_REGISTERS]
            for side in (first, second)
        )
        return pa.array(
            set_sketch.estimate_jaccard(
                *registers, first_size.to_numpy(), second_size.to_numpy()
            )
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                _is_near_duplicate(text.as_py(), other_text.as_py(), likeness)
                for text, other_text in zip(*batch.columns[2:])
            ]
            yield batch.select(["id", "other"]).filter(pa.array(is_match, pa.bool_()))

    sketch_pairs = join_both_sides(
        pairs.distinct(), classes.select("id", "size", "sketch")
    )
    is_candidate = (
        estimate_similarity("sketch", "other_sketch", "size", "other_size")
        >= likeness.percent / 100 - JACCARD_ESTIMATE_TOLERANCE
    )
    text_pairs = join_both_sides(
        sketch_pairs.filter(is_candidate).select("id", "other"), texts
    ).select("id", "other", "text", "other_text")
    return text_pairs.mapInArrow(verify_pairs, text_pairs.select("id", "other").schema)


def _is_near_duplicate(
    first: bytes | None, second: bytes | None, likeness: SimilarityConfig
) -> bool:
    """Check the Jaccard threshold on the actual shingles rather than their hashes."""
    first_set, second_set = (
        set(zip(*(words[shift:] for shift in range(min(likeness.words, len(words))))))
        for words in ((first or b"").lower().split(), (second or b"").lower().split())
    )
    return bool(first_set) and likeness.reached(
        len(first_set & second_set), len(first_set), len(second_set)
    )


def _find_cross_component_pairs(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs covering every cross-component match between members of multi-component buckets."""
    unresolved = lookup(
        members, _find_multi_component_keys(members, "bucket"), "bucket", "left_semi"
    ).select("id", "component")
    prefixes = _prefixes(
        lookup(texts, broadcast_if_small(stored(unresolved.distinct())), "id"), likeness
    )
    # Join on each shingle's components first, so that pairs within a component are never generated.
    component_stats = prefixes.groupBy("shingle", col("component").alias("earlier"))
    component_stats = component_stats.agg(
        F.min("size").alias("other_size"), F.max("room").alias("other_room")
    )
    can_match = likeness.reached(
        least("room", "other_room"), col("size"), col("other_size")
    )
    probes = lookup(prefixes, component_stats, "shingle").filter(
        can_match & (col("earlier") < col("component"))
    )
    other_prefixes = prefixes.toDF(
        "shingle", "other", "earlier", "other_size", "other_room"
    )
    pairs = lookup(
        probes.drop("other_size", "other_room"), other_prefixes, ["shingle", "earlier"]
    )
    return pairs.filter(can_match).select("id", "other")


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component, each with its ``group_size``."""
    spans_components = (F.min("component") != F.max("component")).alias("contested")
    return (
        df.groupBy(key)
        .agg(count("*").alias("group_size"), spans_components)
        .filter("contested")
        .drop("contested")
    )


def _prefixes(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: every ``shingle`` that could be the rarest it shares with a match in another component.

    Rows include the set's ``id``, ``component`` and ``size``, and ``room``, the maximum overlap from that shingle on.
    """

    def build_shingle_sets(batch: TextBatch) -> pa.Array:
        shingles, sizes = shingle_hashes(batch, likeness.words)
        return list_array(lengths_to_offsets(sizes), shingles.view(np.int64))

    sets = texts.select(
        "id",
        "component",
        map_texts(build_shingle_sets, "text", "array<bigint>").alias("set"),
    )
    exploded = stored(sets).selectExpr(
        "id", "component", "bigint(size(set)) AS size", "explode(set) AS shingle"
    )
    shared = join_groups(
        exploded,
        stored(_find_multi_component_keys(exploded, "shingle")),
        "shingle",
        "id",
    )
    max_overlap, size = col("room"), col("size")
    frequency_window = Window.partitionBy("id").orderBy(desc("group_size"), "shingle")
    ranked = shared.withColumn(
        "room", row_number().over(frequency_window).cast("bigint")
    )
    ranked = stored(ranked.filter(likeness.reached(max_overlap, size, max_overlap)))
    # Sets of similar size need more overlap than a set and its subset, which shortens most prefixes further.
    min_sizes = ranked.groupBy("shingle").agg(F.min("size").alias("least_size"))
    prefixes = lookup(ranked, min_sizes, "shingle").filter(
        likeness.reached(max_overlap, size, col("least_size"))
    )
    return stored(prefixes.select("shingle", "id", "component", "size", "room"))
