"""Text batches stored as one contiguous UTF-8 buffer, for vectorised rather than row-by-row processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shopsift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_true_runs,
)
from shopsift.session import BATCH_SETTINGS, set_defaults

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
IS_LETTER_BYTE = np.array(
    [value > 127 or bytes([value]).isalnum() for value in range(256)]
)
PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Intermediate arrays are tens of times larger than the texts and should fit in the CPU cache.
SLICE_BYTES = 1 << 18
MAX_SLICE_ROWS = 2048


class Spans(NamedTuple):
    """Byte ranges in a batch. The ranges of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """Texts concatenated in one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a batch from an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(
        self, max_bytes: int = SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
    ) -> Iterator[slice]:
        """Yield consecutive row slices within both limits. A text over ``max_bytes`` gets its own slice, unsplit."""
        start = 0
        while start < len(self):
            byte_limit_stop = (
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_bytes, "right"
                    )
                )
                - 1
            )
            stop = min(max(byte_limit_stop, start + 1), start + max_rows)
            yield slice(start, stop)
            start = stop

    def stretches(
        self, before: int = 0, after: int = 0
    ) -> Iterator[tuple[int, slice, TextBatch]]:
        """Split the data into chunks of ``SLICE_BYTES``, regardless of text boundaries.

        Each chunk is extended by ``before`` and ``after`` bytes of context. Yields the chunk's start offset, its
        slice within the extended range, and a batch with every text clipped to that range.
        """
        for start in range(0, max(len(self.data), 1), SLICE_BYTES):
            stop = min(start + SLICE_BYTES, len(self.data))
            low, high = max(start - before, 0), stop + after
            yield start, slice(start - low, stop - low), TextBatch(
                self.data[low:high], self.offsets.clip(low, high) - low
            )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Copy the given byte ranges, which may overlap, into a new batch."""
        view = memoryview(self.data)
        data = b"".join(
            [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        return TextBatch(
            np.frombuffer(data, np.uint8), lengths_to_offsets(ends - starts)
        )

    def take(self, indices: np.ndarray) -> TextBatch:
        """Copy the texts at the given indices into a new batch."""
        return TextBatch.of(self.to_arrow().take(indices))

    def distinct(self) -> tuple[TextBatch, np.ndarray]:
        """Dictionary-encode the batch, returning the distinct texts and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBatch.of(encoded.dictionary), encoded.indices.to_numpy()

    def ascii_lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            self.data | (self.data - ord("A") < 26).view(np.uint8) << 5, self.offsets
        )

    def octets(self, byte_order: str = "<", beyond: int = 0) -> np.ndarray:
        """Return the eight bytes at each offset as a uint64, up to ``beyond`` bytes past the end, with zero padding."""
        padded = np.concatenate([self.data, np.zeros(beyond + 8, np.uint8)])
        return np.ndarray(len(padded) - 7, f"{byte_order}u8", padded, strides=(1,))

    def words(self, is_word_byte: np.ndarray = IS_WORD_BYTE) -> Spans:
        """Return the maximal runs of bytes flagged in the ``is_word_byte`` lookup table."""
        starts, ends = find_true_runs(is_word_byte.take(self.data), self.offsets)
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range that depends only on its content."""
        chunk_counts = np.maximum((ends - starts + 7) >> 3, 1)
        span_idx = lengths_to_parent_indices(chunk_counts)
        positions = starts[span_idx] + 8 * concat_ranges(0, chunk_counts)
        remaining_bytes = ends[span_idx] - positions
        chunk_hashes = mix64(
            self.octets()[positions] & PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return np.add.reduceat(
            mix64(chunk_hashes + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(chunk_counts)[:-1],
        )


def map_texts(
    function: Callable[[TextBatch], pa.Array],
    text: Column | str,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Column:
    """Apply ``function`` to slices of a text column in an Arrow UDF. It must return one value per text."""

    def apply_to_slices(column: pa.Array) -> pa.Array:
        texts = TextBatch.of(column)
        return pa.concat_arrays(
            [function(texts[rows]) for rows in texts.slices(max_bytes, max_rows)]
        )

    set_defaults(SparkSession.active(), BATCH_SETTINGS)
    # Mark the UDF nondeterministic, or the optimiser may duplicate it in every filter and projection that uses it.
    text_udf = arrow_udf(apply_to_slices, result_type).asNondeterministic()
    return text_udf((col(text) if isinstance(text, str) else text).cast("binary"))
