"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes triggers a chunk boundary whenever it falls below a threshold, on average
once per *block size*. Each chunk adds one character to a signature, so an edit changes only the characters of the
affected chunks. A fingerprint has the format ``block size:signature:signature at twice the block size``. Two
fingerprints are compared by the edit distance between their signatures at a shared block size.

On text that repeats a short phrase, the hash triggers either every few bytes or never. To handle this, the same
window cannot retrigger within one block size, and a boundary is forced after ``MAX_CHUNK_FACTOR`` block sizes.

The block size scales with text length, so signatures always cover the whole text. Null text is treated as empty and
has the fingerprint ``2::``. These are column functions: they process rows independently and do not affect other columns.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shopsift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from shopsift.llm.texts import PREFIX_MASKS, TextBatch, map_texts

ROLLING_WINDOW_BYTES = 7
# The target signature length is 32 to 64 characters. Repetitive texts that would far exceed it use larger blocks.
TARGET_CHUNKS = 64
MAX_CHUNKS = 2 * TARGET_CHUNKS
MAX_CHUNK_FACTOR = 3
# Unrelated signatures share individual characters by chance, but rarely a substring this long.
MIN_COMMON_CHUNKS = 4

# Chunks of very large texts are hashed in slices of this size.
_SLICE_BYTES = 1 << 16
_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text's UTF-8 bytes. Equal texts have equal fingerprints."""
    return map_texts(fingerprints_of, text, "string")


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Equal fingerprints score 1. Fingerprints with no shared block size or no common run of chunks score 0.
    """

    def compare_batch(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        pairs = zip(first_batch.to_pylist(), second_batch.to_pylist())
        return pa.array(
            [None if None in pair else compare(*pair) for pair in pairs], pa.float64()
        )

    return arrow_udf(compare_batch, "double")(first, second)


def fingerprints_of(texts: TextBatch) -> pa.Array:
    """Compute the fingerprint of each text in a batch."""
    # The block size is 2 ** level.
    levels = np.ceil(np.log2(np.maximum(texts.sizes / TARGET_CHUNKS, 2))).astype(
        np.uint64
    )
    positions, hashes = _find_trigger_candidates(texts, levels)
    while True:
        fine_bounds = _chunk_bounds(texts, positions, hashes, levels)
        chunk_counts = np.diff(np.searchsorted(fine_bounds, texts.offsets))
        if chunk_counts.max() < MAX_CHUNKS:
            break
        levels += chunk_counts >= MAX_CHUNKS
    coarse_bounds = _chunk_bounds(texts, positions, hashes, levels + 1)
    parts = [
        pa.array(1 << levels),
        _compute_signatures(texts, fine_bounds),
        _compute_signatures(texts, coarse_bounds),
    ]
    return pc.binary_join_element_wise(*(part.cast(pa.string()) for part in parts), ":")


def compare(first: str, second: str) -> float:
    """Return the highest similarity between two fingerprints across their shared block sizes."""
    if first == second:
        return 1.0
    first_signatures = _parse_fingerprint(first)
    second_signatures = _parse_fingerprint(second)
    return max(
        (
            _signature_similarity(first_signatures[size], second_signatures[size])
            for size in first_signatures.keys() & second_signatures.keys()
        ),
        default=0.0,
    )


def edit_distance(first: str, second: str) -> int:
    """Compute the insertion/deletion edit distance using bit-parallel longest common subsequence (LCS)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for character in second:
        matches = row & char_masks.get(character, 0)
        row = (row + matches | row - matches) & full_mask
    lcs_length = len(first) - row.bit_count()
    return len(first) + len(second) - 2 * lcs_length


def _rolling_hashes(texts: TextBatch) -> np.ndarray:
    """Hash the window ending at each byte. Each text is left-padded with zeros."""
    padded = TextBatch(
        np.concatenate([np.zeros(ROLLING_WINDOW_BYTES - 1, np.uint8), texts.data]),
        texts.offsets,
    )
    windows = padded.octets()[: len(texts.data)] & PREFIX_MASKS[ROLLING_WINDOW_BYTES]
    for position in range(ROLLING_WINDOW_BYTES - 1):
        windows[texts.offsets[:-1][texts.sizes > position] + position] &= ~PREFIX_MASKS[
            ROLLING_WINDOW_BYTES - 1 - position
        ]
    return mix64(windows + GOLDEN_GAMMA)


def _find_trigger_candidates(
    texts: TextBatch, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of rolling hashes that can trigger a boundary at each text's level or higher."""
    positions, values = [], []
    for start, valid_range, segment in texts.stretches(before=ROLLING_WINDOW_BYTES - 1):
        hashes = _rolling_hashes(segment)[valid_range]
        trigger_indices = np.flatnonzero(
            hashes >> np.repeat(64 - levels, segment.sizes)[valid_range] == 0
        )
        positions.append(start + trigger_indices)
        values.append(hashes[trigger_indices])
    return np.concatenate(positions), np.concatenate(values)


def _chunk_bounds(
    texts: TextBatch, positions: np.ndarray, hashes: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the chunk offsets. A chunk ends after a trigger, at the maximum chunk length or at the end of its text."""
    block_sizes = (1 << levels).astype(np.int64)
    text_indices = lengths_to_parent_indices(
        np.diff(np.searchsorted(positions, texts.offsets))
    )
    is_trigger = hashes >> 64 - levels[text_indices] == 0
    positions = positions[is_trigger]
    hashes = hashes[is_trigger]
    text_indices = text_indices[is_trigger]
    is_repeat = (
        (hashes[1:] == hashes[:-1])
        & (text_indices[1:] == text_indices[:-1])
        & (np.diff(positions) < block_sizes[text_indices[1:]])
    )
    bounds = _sorted_union(
        np.delete(positions, np.flatnonzero(is_repeat) + 1) + 1, texts.offsets
    )
    return _split_long_ranges(
        bounds,
        np.repeat(
            MAX_CHUNK_FACTOR * block_sizes,
            np.diff(np.searchsorted(bounds, texts.offsets)),
        ),
    )


def _split_long_ranges(bounds: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
    """Insert extra boundaries so that no range exceeds its entry in ``max_lengths``."""
    split_counts = (np.diff(bounds) - 1) // max_lengths
    return _sorted_union(
        bounds,
        np.repeat(bounds[:-1], split_counts)
        + concat_ranges(1, split_counts) * np.repeat(max_lengths, split_counts),
    )


def _sorted_union(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate([first, second]), kind="stable")
    return merged[run_offsets(merged)[:-1]]


def _compute_signatures(texts: TextBatch, bounds: np.ndarray) -> pa.Array:
    """Build each text's signature by hashing every chunk to one Base64 character."""
    chunk_slices = TextBatch(
        texts.data, _split_long_ranges(bounds, np.full(len(bounds) - 1, _SLICE_BYTES))
    )
    hashes = np.zeros(len(chunk_slices), np.uint64)
    for rows in chunk_slices.slices(max_rows=len(chunk_slices)):
        batch = chunk_slices[rows]
        hashes[rows] = batch.hashes(batch.offsets[:-1], batch.offsets[1:])
    characters = _BASE64_ALPHABET[
        np.add.reduceat(hashes, np.searchsorted(chunk_slices.offsets, bounds[:-1]))
        >> 58
    ]
    return TextBatch(characters, np.searchsorted(bounds, texts.offsets)).to_arrow()


def _parse_fingerprint(fingerprint_str: str) -> dict[int, str]:
    block_size, fine_signature, coarse_signature = fingerprint_str.split(":")
    return {int(block_size): fine_signature, 2 * int(block_size): coarse_signature}


def _signature_similarity(first: str, second: str) -> float:
    min_match_length = min(MIN_COMMON_CHUNKS, max(len(first), len(second)) // 4 + 1)
    if not any(
        first[start : start + min_match_length] in second
        for start in range(len(first) - min_match_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(first, second) / (len(first) + len(second))
