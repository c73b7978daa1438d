"""Batched shuffling of billions of small records.

A Spark row costs far more than a record of a few numbers, so each task packs all its records for a bucket into one
compressed row, called a *parcel*. Spark shuffles and groups parcels like any other rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from shopsift.llm.arrays import mix64, lengths_to_offsets, run_offsets
from shopsift.llm.texts import TextBatch

PARCEL_SCHEMA = "bucket bigint, records binary, payload binary"
# Record fields required for shared-key detection.
KEY_RECORD_FIELDS = [("key", "<u8"), ("owner", "<i8"), ("crowded", "?")]
# A key with multiple owners is hot (``crowded``) if its count exceeds the per-batch or the global threshold.
BATCH_HOT_KEY_THRESHOLD = 32
GLOBAL_HOT_KEY_THRESHOLD = 4096


def by_bucket(
    func: Callable[..., pa.Table],
    parcels: DataFrame,
    other_df: DataFrame | None = None,
    result: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each bucket's table of ``parcels``, cogrouped with ``other_df`` if given."""
    if other_df is None:
        return parcels.groupBy("bucket").applyInArrow(lambda table: func(table), result)
    cogrouped = parcels.groupBy("bucket").cogroup(other_df.groupBy("bucket"))
    return cogrouped.applyInArrow(lambda table, other: func(table, other), result)


def pack(
    records: np.ndarray, buckets: np.ndarray, payloads: TextBatch | None = None
) -> pa.Table:
    """Pack records into one parcel per non-empty bucket. With ``payloads``, the ``size`` field holds their lengths."""
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    # Byte-shuffle the records for better compression, since most byte positions barely vary.
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    packed_records = [
        compress(record_bytes[start:stop].T.tobytes())
        for start, stop in pairwise(offsets)
    ]
    packed_payloads = [None] * len(packed_records)
    if payloads is not None:
        payloads = payloads.take(order)
        packed_payloads = [
            compress(payloads.data[start:stop])
            for start, stop in pairwise(payloads.offsets[offsets])
        ]
    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int64)
    columns = [
        bucket_ids,
        pa.array(packed_records, pa.binary()),
        pa.array(packed_payloads, pa.binary()),
    ]
    return pa.table(columns, ["bucket", "records", "payload"])


def unpack(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialise parcels into an array of records."""
    record_bytes = [
        buffer.reshape(dtype.itemsize, -1).T
        for buffer in _decompress_column(parcels["records"])
    ]
    return np.ascontiguousarray(np.concatenate(record_bytes)).view(dtype).ravel()


def unpack_with_payloads(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, TextBatch]:
    """Deserialise parcels into records and their payloads."""
    records = unpack(parcels, dtype)
    return records, TextBatch(
        np.concatenate(_decompress_column(parcels["payload"])),
        lengths_to_offsets(records["size"]),
    )


def pack_key_records(records: np.ndarray, num_buckets: int) -> pa.Table:
    """Hash-partition records with ``KEY_RECORD_FIELDS`` by key and pack them into parcels.

    If a key is hot in this batch, one record stays unsalted to flag it in the key's bucket. The rest are salted,
    which is safe because they already carry the ``crowded`` flag. Batches must be identical across task retries.
    """
    keys = records["key"].copy()
    sorted_keys = np.sort(records["key"])
    frequent_keys = sorted_keys[BATCH_HOT_KEY_THRESHOLD:][
        sorted_keys[BATCH_HOT_KEY_THRESHOLD:] == sorted_keys[:-BATCH_HOT_KEY_THRESHOLD]
    ]
    frequent_indices = np.flatnonzero(
        pc.is_in(keys, pa.array(np.unique(frequent_keys)))
    )
    order, offsets, is_shared = _group_by_key(records[frequent_indices])
    is_salted = np.repeat(is_shared, np.diff(offsets))
    records["crowded"][frequent_indices[order]] = is_salted
    is_salted[offsets[:-1]] = False
    keys[frequent_indices[order[is_salted]]] += (
        sorted_keys.sum() ^ records["owner"].astype(np.uint64).sum()
    )
    return pack(
        records, (mix64(keys) % num_buckets).astype(np.min_scalar_type(num_buckets))
    )


def find_shared_key_records(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return a bucket's records whose key has multiple owners, with ``crowded`` set consistently for each key."""
    records = unpack(parcels, dtype)
    order, offsets, is_shared = _group_by_key(records)
    counts = np.diff(offsets)
    is_hot = np.logical_or.reduceat(
        records["crowded"][order], offsets[:-1]
    ) | is_shared & (counts > GLOBAL_HOT_KEY_THRESHOLD)
    records["crowded"][order] = np.repeat(is_hot, counts)
    return records[np.sort(order[np.repeat(is_hot | is_shared, counts)])]


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort records by key, the group offsets, and whether each key has multiple owners."""
    order = np.argsort(records["key"])
    offsets = run_offsets(records["key"][order])
    owners = records["owner"][order]
    return (
        order,
        offsets,
        np.minimum.reduceat(owners, offsets[:-1])
        != np.maximum.reduceat(owners, offsets[:-1]),
    )


def _decompress_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        np.frombuffer(buffer, np.uint8)
        for buffer in (b"", *map(decompress, column.to_pylist()))
    ]
