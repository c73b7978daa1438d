"""Substring deduplication with suffix arrays.

A *window* is a substring of ``length`` bytes within one text. A byte is removed if it is covered by a window that
also occurs in a document with a smaller ``doc_id``. Matching uses the original input, and the result is exact.

A suffix array of the whole corpus would not fit in memory, so suffixes are partitioned into blocks that co-locate
equal windows:

1. A window's *anchor* is the minimum hash of its k-grams (its minimizer). Consecutive windows usually share an
   anchor and form one *fragment*. Fragments whose anchor occurs in no other document cannot contain a duplicate
   and are filtered out.
2. The remaining fragments are extracted and partitioned into blocks by anchor. Skewed anchors are split: their
   fragments are first compared within their own shard, then each window's earliest occurrences are repartitioned
   by window hash. If one record per shard would overflow a block, they are first tree-reduced over groups of shards.
3. Each block sorts its suffixes bucket by bucket (``suffix_array``). Every run of suffixes with the same window
   identifies the earliest document containing it, and its occurrences in all later documents become spans.
4. The spans are joined back to their texts and removed.

A task holds one shard or block at a time. Its memory scales with ``shard_bytes`` or the longest text, not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from shopsift.llm import arrays, parcels
from shopsift.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from shopsift.llm.frames import spread, stored
from shopsift.llm.parcels import PARCEL_SCHEMA, by_bucket
from shopsift.llm.suffix_array import SuffixSorter
from shopsift.llm.texts import TextBatch
from shopsift.operators.groups import MAX_BROADCAST_ROWS, union_all

MIN_SPAN_BYTES = 50
SHARD_BYTES = 4 << 20

_MAX_ID = 2**63 - 1
_SHARDS_PER_BUCKET = 4
# Rows are keyed by document id (owner) and variant, to distinguish different texts with the same id.
_ROW_DTYPE = np.dtype(
    [
        ("owner", "<i8"),
        ("variant", "<i8"),
        ("anonymous", "?"),
        ("copies", "<i4"),
        ("size", "<i4"),
    ]
)
_OCCURRENCE_DTYPE = np.dtype(
    [("owner", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
_FRAGMENT_DTYPE = np.dtype(
    [*parcels.KEY_RECORD_FIELDS, ("variant", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary, copies int"


def remove_repeated_spans(
    docs: DataFrame, length: int = MIN_SPAN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` as byte offsets, and ``kept`` bytes.

    A span boundary may split a character; use ``make_valid_utf8`` to convert ``kept`` back to text. Null texts are
    treated as empty, and texts shorter than ``length`` are unchanged. Repeats within a document, or among rows with
    the same id, are retained. A null id is treated as the largest id. Duplicate rows are all returned, other
    columns are ignored, and empty input produces empty output.
    """
    if length < 8:
        raise ValueError("windows must have at least eight bytes")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        -(-total_bytes // shard_bytes),
        _SHARDS_PER_BUCKET * docs.sparkSession.sparkContext.defaultParallelism,
    )
    stages = _SpanDedupStages(length, num_shards, shard_bytes)

    keyed_docs = _with_document_keys(docs).sortWithinPartitions(
        "owner", "variant", "anonymous"
    )
    texts = keyed_docs.mapInArrow(stages.deal_texts, PARCEL_SCHEMA)
    shared_fragments = stored(
        by_bucket(
            stages.keep_shared,
            keyed_docs.mapInArrow(stages.claim_anchors, PARCEL_SCHEMA),
        )
    )
    blocks = [by_bucket(stages.cut_fragments, texts, shared_fragments)]
    while stages.fan_in ** len(blocks) < num_shards:
        reduce_windows = partial(
            stages.pass_on, reach=stages.fan_in ** (len(blocks) + 1)
        )
        blocks.append(
            by_bucket(reduce_windows, blocks[-1].filter(col("bucket") >= num_shards))
        )
    spans = by_bucket(stages.find_repeats, union_all(blocks))
    deduplicated = by_bucket(stages.remove_spans, texts, spans, result=_RESULT_SCHEMA)
    return deduplicated.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def find_anchored_fragments(
    texts: TextBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, size and anchor of each run of consecutive windows with the same anchor."""
    kgram_size = max(8, length * 2 // 5)
    octets = texts.octets(beyond=length).copy()
    num_kgrams = len(texts.data) + length - kgram_size
    chunk_offsets = [*range(0, kgram_size - 8, 8), kgram_size - 8]
    multipliers = mix64(np.arange(1, len(chunk_offsets) + 1, dtype=np.uint64)) | 1
    anchors = sum(
        octets[offset : offset + num_kgrams] * multiplier
        for offset, multiplier in zip(chunk_offsets, multipliers)
    )
    covered = 1
    while step := min(covered, length - kgram_size + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    bounds = np.sort(
        np.concatenate([run_offsets(anchors), texts.offsets, start_limits])
    )
    bounds = bounds[run_offsets(bounds)[:-1]]
    has_full_window = bounds[:-1] < np.repeat(
        start_limits, np.diff(np.searchsorted(bounds, texts.offsets))
    )
    starts = bounds[:-1][has_full_window]
    return starts, np.diff(bounds)[has_full_window] + length - 1, anchors[starts]


@dataclass(frozen=True)
class _SpanDedupStages:
    """Executor-side pipeline stages, in execution order. The number of blocks equals the number of text shards."""

    length: int
    shards: int
    shard_bytes: int

    @property
    def fan_in(self) -> int:
        """Number of single-window records that fit in a block."""
        return max(self.shard_bytes // (self.length + _OCCURRENCE_DTYPE.itemsize), 2)

    def claim_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in self._portions(batches):
            fragments = np.concatenate(
                [self._fragments(rows[chunk], texts[chunk]) for chunk in texts.slices()]
            )
            yield from parcels.pack_key_records(
                fragments, self.shards // _SHARDS_PER_BUCKET
            ).to_batches()

    def keep_shared(self, packed_fragments: pa.Table) -> pa.Table:
        fragments = parcels.find_shared_key_records(packed_fragments, _FRAGMENT_DTYPE)
        # Later stages only use the anchor for partitioning, so replace it with its block id.
        fragments["key"] = mix64(mix64(fragments["key"])) % self.shards
        return parcels.pack(fragments, self._shard_of(fragments))

    def deal_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in self._portions(batches):
            yield from parcels.pack(rows, self._shard_of(rows), texts).to_batches()

    def cut_fragments(self, shard: pa.Table, shared_fragments: pa.Table) -> pa.Table:
        rows, texts = parcels.unpack_with_payloads(shard, _ROW_DTYPE)
        fragments = parcels.unpack(shared_fragments, _FRAGMENT_DTYPE)
        occurrences = _build_records(_OCCURRENCE_DTYPE, fragments)
        is_skewed = fragments["crowded"]
        starts = (
            texts.offsets[_find_row_indices(rows, occurrences)] + occurrences["start"]
        )
        substrings = texts.cut(starts, starts + occurrences["size"])
        block_ids = np.where(is_skewed, self._shard_of(occurrences), fragments["key"])
        skewed_windows = self._earliest_windows(
            occurrences[is_skewed], substrings.take(np.flatnonzero(is_skewed))
        )
        return pa.concat_tables(
            [parcels.pack(occurrences, block_ids, substrings), *skewed_windows]
        )

    def pass_on(self, block: pa.Table, reach: int) -> pa.Table:
        return self._deal_windows(
            *parcels.unpack_with_payloads(block, _OCCURRENCE_DTYPE), reach
        )

    def find_repeats(self, block: pa.Table) -> pa.Table:
        occurrences, substrings = parcels.unpack_with_payloads(block, _OCCURRENCE_DTYPE)
        substrings, substring_idx = substrings.distinct()
        doc_ranks = np.unique(occurrences["owner"], return_inverse=True)[1].astype(
            np.int32
        )
        min_doc_ranks = np.repeat(
            _min_by_group(doc_ranks, substring_idx, len(substrings)), substrings.sizes
        )
        sorter = SuffixSorter(substrings)
        for suffixes in sorter.buckets(
            concat_ranges(substrings.offsets[:-1], substrings.sizes - self.length + 1)
        ):
            runs = sorter.runs(suffixes, self.length)
            min_doc_ranks[suffixes] = np.repeat(
                np.minimum.reduceat(min_doc_ranks[suffixes], runs[:-1]), np.diff(runs)
            )

        window_counts = occurrences["size"] - self.length + 1
        offsets = lengths_to_offsets(window_counts)
        is_duplicate = min_doc_ranks[
            concat_ranges(substrings.offsets[substring_idx], window_counts)
        ] < np.repeat(doc_ranks, window_counts)
        starts, ends = find_true_runs(is_duplicate, offsets)
        occurrence_idx = np.searchsorted(offsets, starts, "right") - 1
        span_starts = (
            occurrences["start"][occurrence_idx] + starts - offsets[occurrence_idx]
        )
        spans = _build_records(
            _OCCURRENCE_DTYPE,
            occurrences[occurrence_idx],
            start=span_starts,
            size=ends - starts + self.length - 1,
        )
        return parcels.pack(spans, self._shard_of(spans))

    def remove_spans(self, shard: pa.Table, found: pa.Table) -> pa.Table:
        rows, texts = parcels.unpack_with_payloads(shard, _ROW_DTYPE)
        spans = parcels.unpack(found, _OCCURRENCE_DTYPE)
        starts = texts.offsets[_find_row_indices(rows, spans)] + spans["start"]
        max_ends = np.zeros(len(texts.data), np.int32)
        np.maximum.at(max_ends, starts, (starts + spans["size"]).astype(np.int32))
        is_removed = np.maximum.accumulate(max_ends) > np.arange(
            len(max_ends), dtype=np.int32
        )

        starts, ends = find_true_runs(is_removed, texts.offsets)
        offsets = np.searchsorted(starts, texts.offsets)
        text_starts = np.repeat(texts.offsets[:-1], np.diff(offsets))
        merged_spans = arrays.list_array(
            offsets,
            arrays.struct_array(start=starts - text_starts, end=ends - text_starts),
        )
        cleaned_texts = TextBatch(
            texts.data[~is_removed],
            texts.offsets - lengths_to_offsets(ends - starts)[offsets],
        )
        first_row_idx = _find_row_indices(rows, rows)
        columns = {
            "doc_id": pa.array(rows["owner"].copy(), mask=rows["anonymous"].copy()),
            "n_bytes": texts.sizes,
            "spans": merged_spans.take(first_row_idx),
            "kept": cleaned_texts.to_arrow().take(first_row_idx).cast(pa.binary()),
            "copies": rows["copies"].copy(),
        }
        return pa.table(columns)

    def _portions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, TextBatch]]:
        """Yield rows and texts in chunks the size of a few shards, collapsing consecutive duplicates into a count."""
        for batch in batches:
            key_columns = {
                name: batch[name].to_numpy(False)
                for name in ("owner", "variant", "anonymous")
            }
            bounds, texts = run_offsets(*key_columns.values()), TextBatch.of(
                batch["text"]
            )
            texts = texts.take(bounds[:-1]) if len(bounds) <= len(texts) else texts
            run_keys = {
                name: column[bounds[:-1]] for name, column in key_columns.items()
            }
            rows = _build_records(
                _ROW_DTYPE, run_keys, copies=np.diff(bounds), size=texts.sizes
            )
            for chunk in texts.slices(
                _SHARDS_PER_BUCKET * self.shard_bytes, len(texts)
            ):
                yield rows[chunk], texts[chunk]

    def _fragments(self, rows: np.ndarray, texts: TextBatch) -> np.ndarray:
        starts, sizes, anchors = find_anchored_fragments(texts, self.length)
        fragment_counts = np.diff(np.searchsorted(starts, texts.offsets))
        doc_keys = {
            name: np.repeat(rows[name], fragment_counts)
            for name in ("owner", "variant")
        }
        starts -= np.repeat(texts.offsets[:-1], fragment_counts)
        return _build_records(
            _FRAGMENT_DTYPE,
            doc_keys,
            key=anchors,
            crowded=False,
            start=starts,
            size=sizes,
        )

    def _earliest_windows(
        self, occurrences: np.ndarray, substrings: TextBatch
    ) -> Iterator[pa.Table]:
        """Split fragments into windows and yield their locally earliest occurrences, partitioned by window hash."""
        occurrences, substrings = _filter_to_earliest_document(occurrences, substrings)
        for chunk in substrings.slices():
            window_counts = substrings.sizes[chunk] - self.length + 1
            fragment_idx = lengths_to_parent_indices(window_counts) + chunk.start
            shifts = concat_ranges(0, window_counts)
            starts = substrings.offsets[fragment_idx] + shifts
            window_records = _build_records(
                _OCCURRENCE_DTYPE,
                occurrences[fragment_idx],
                start=occurrences["start"][fragment_idx] + shifts,
                size=self.length,
            )
            yield self._deal_windows(
                window_records,
                substrings.cut(starts, starts + self.length),
                self.fan_in,
            )

    def _deal_windows(
        self, occurrences: np.ndarray, windows: TextBatch, reach: int
    ) -> pa.Table:
        """Partition each window's earliest occurrences, co-locating equal windows from groups of ``reach`` shards.

        If one group does not cover all shards, block ids start at ``shards`` to mark them for another reduce round.
        """
        occurrences, windows = _filter_to_earliest_document(occurrences, windows)
        hashes = windows.hashes(windows.offsets[:-1], windows.offsets[1:])
        if reach >= self.shards:
            return parcels.pack(occurrences, hashes % self.shards, windows)
        shard_groups = self._shard_of(occurrences) // reach
        return parcels.pack(
            occurrences, self.shards + (hashes + shard_groups) % self.shards, windows
        )

    def _shard_of(self, records: np.ndarray) -> np.ndarray:
        shard_ids = (
            mix64(
                mix64(records["owner"].astype(np.uint64))
                + records["variant"].astype(np.uint64)
            )
            % self.shards
        )
        return shard_ids.astype(np.min_scalar_type(self.shards))


def _with_document_keys(docs: DataFrame) -> DataFrame:
    """Return each row's ``owner`` (document id), ``anonymous`` (null id flag), binary ``text`` and ``variant``.

    The variant is a 64-bit hash of the text. It is shuffled with every fragment and does not compress, so it is set
    to 0 for rows with a unique id, unless there are too many duplicate ids to broadcast.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("owner")
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    keyed_docs = spread(docs).select(doc_id, isnull("doc_id").alias("anonymous"), text)
    duplicate_ids = stored(docs.groupBy(doc_id).count().filter("count > 1"))
    if duplicate_ids.count() > MAX_BROADCAST_ROWS:
        return keyed_docs.withColumn("variant", xxhash64("text"))
    variant = when(isnull("count"), 0).otherwise(xxhash64("text"))
    return (
        keyed_docs.join(broadcast(duplicate_ids), "owner", "left")
        .withColumn("variant", variant)
        .drop("count")
    )


def _build_records(
    kind: np.dtype, source: np.ndarray | dict, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array of dtype ``kind`` from ``fields``, copying the remaining fields from ``source``."""
    records = np.empty(len(source["owner"]), kind)
    for name in kind.names:
        records[name] = fields[name] if name in fields else source[name]
    return records


def _find_row_indices(rows: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Return the index of the first row matching each record's (owner, variant) key."""
    doc_ids = np.sort(rows["owner"])
    variants = np.unique(rows["variant"])
    row_keys, record_keys = (
        np.searchsorted(doc_ids, side["owner"]) * len(variants)
        + np.searchsorted(variants, side["variant"])
        for side in (rows, records)
    )
    order = np.argsort(row_keys, kind="stable")
    return order[np.searchsorted(row_keys[order], record_keys)]


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    minima = np.full(num_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minima, group_ids, values)
    return minima


def _filter_to_earliest_document(
    occurrences: np.ndarray, substrings: TextBatch
) -> tuple[np.ndarray, TextBatch]:
    """Keep only the occurrences with the smallest document id for each distinct substring."""
    unique_substrings, substring_idx = substrings.distinct()
    earliest_idx = np.flatnonzero(
        occurrences["owner"]
        == _min_by_group(occurrences["owner"], substring_idx, len(unique_substrings))[
            substring_idx
        ]
    )
    return occurrences[earliest_idx], substrings.take(earliest_idx)
