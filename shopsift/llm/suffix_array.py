"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The sample suffixes, the 7 of every 32 that start in the cover, are ranked first. For any two suffixes, some common
shift of fewer than 32 bytes maps both into the sample. Two suffixes that share their first 32 bytes can therefore
be compared with two rank lookups, however long their common prefix is. The suffix array is then built one bucket
at a time and is never fully materialised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shopsift.llm.texts import TextBatch

PERIOD = 32
# Every residue modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
SUFFIXES_PER_BUCKET = 1 << 16

_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that maps both into the cover.
_SHIFTS = (_COVERED[:, None] & _COVERED[None, :]).argmax(axis=2)
_COVER_INDEX = np.cumsum(_COVERED[0]) - 1


class _PartialSuffixOrder:
    """Partially sorted suffixes. ``slots`` holds the indices still tied, and ``opens`` marks each tie group's start."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self.suffixes = suffixes
        self.slots = np.arange(len(suffixes) if len(suffixes) > 1 else 0)
        self.opens = self.slots == 0

    def tied(self) -> np.ndarray:
        return self.suffixes[self.slots]

    def ties(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each tie group's start offset in ``slots`` and its size."""
        group_starts = np.flatnonzero(self.opens)
        return group_starts, np.diff(group_starts, append=len(self.slots))

    def free_bits(self) -> int:
        """Return the bits left for a sort key in a 64-bit word that also holds its group id and slot index."""
        return (
            64
            - len(self.slots).bit_length()
            - int(np.count_nonzero(self.opens)).bit_length()
        )

    def refine(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort each tie group by ``keys``, which holds one key of ``key_bits`` bits per slot."""
        group_ids, keys, slot_bits = (
            np.cumsum(self.opens, dtype=np.uint64),
            keys.astype(np.uint64),
            len(keys).bit_length(),
        )
        if key_bits <= self.free_bits():
            packed = np.sort(
                (group_ids << key_bits | keys) << slot_bits
                | np.arange(len(keys), dtype=np.uint64)
            )
            order = (packed & (1 << slot_bits) - 1).view(np.int64)
        else:
            order = np.lexsort((keys, group_ids))
        self.suffixes[self.slots], keys = self.tied()[order], keys[order]
        is_group_start = np.append(self.opens, True)
        is_group_start[1:-1] |= keys[1:] != keys[:-1]
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        self.slots, self.opens = self.slots[still_tied], is_group_start[still_tied]


class SuffixSorter:
    """Sorts suffixes of the concatenated texts. Each suffix is represented by its start offset."""

    def __init__(self, texts: TextBatch) -> None:
        self._octets = texts.octets(">", beyond=PERIOD)
        self._rank_sample(len(texts.data))

    def buckets(
        self, suffixes: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield sorted suffixes in buckets of about ``size``. Suffixes with equal 8-byte prefixes share a bucket."""
        stride = max(size // 64, 1)
        splitters = np.unique(
            np.sort(self._heads(suffixes[::stride]))[size // stride :: size // stride]
        )
        bucket_ids = np.searchsorted(splitters, self._heads(suffixes)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in range(len(splitters) + 1):
            ordering = self._by_period(suffixes[bucket_ids == bucket])
            while len(ordering.slots):
                self._partition(ordering)
            if len(ordering.suffixes):
                yield ordering.suffixes

    def runs(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return the offsets of runs of sorted suffixes that share a prefix of ``length`` bytes (at least eight)."""
        match_idx = np.arange(1, len(suffixes))
        for depth in (length - 8, *range(0, length - 8, 8)):
            current, previous = (
                self._heads(suffixes[indices] + depth)
                for indices in (match_idx, match_idx - 1)
            )
            match_idx = match_idx[current == previous]
        return np.delete(np.arange(len(suffixes) + 1), match_idx)

    def _heads(self, suffixes: np.ndarray) -> np.ndarray:
        return self._octets[suffixes].astype(np.uint64)

    def _by_period(self, suffixes: np.ndarray) -> _PartialSuffixOrder:
        """Sort by the first ``PERIOD`` bytes, a few bytes per pass, refining only the remaining ties."""
        ordering, depth = _PartialSuffixOrder(suffixes), 0
        while depth < PERIOD and len(ordering.slots):
            key_bytes = min(max(ordering.free_bits() // 8, 1), PERIOD - depth)
            ordering.refine(
                self._heads(ordering.tied() + depth) >> 64 - 8 * key_bytes,
                8 * key_bytes,
            )
            depth += key_bytes
        return ordering

    def _rank_sample(self, size: int) -> None:
        """Rank the sample suffixes by prefix doubling. Positions past the end rank lowest, in reverse order."""
        sample = np.add.outer(
            np.arange(0, size + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        num_in_bounds = int(np.searchsorted(sample, size))
        self._ranks = np.arange(len(sample), dtype=np.int32)[::-1].copy()
        ordering = self._by_period(sample[:num_in_bounds])
        changed = np.arange(num_in_bounds)
        prefix_length = PERIOD
        while True:
            group_starts, group_sizes = ordering.ties()
            for slots, ranks in (
                (changed, changed),
                (ordering.slots, np.repeat(ordering.slots[group_starts], group_sizes)),
            ):
                self._ranks[_sample_index(ordering.suffixes[slots])] = (
                    ranks + len(sample) - num_in_bounds
                )
            changed = ordering.slots
            if not len(changed):
                return
            ordering.refine(
                self._ranks[_sample_index(ordering.tied() + prefix_length)],
                len(sample).bit_length(),
            )
            prefix_length *= 2

    def _partition(self, ordering: _PartialSuffixOrder) -> None:
        """Run one quicksort partition step on all tie groups, comparing each suffix with its pivot by sample rank."""
        tied, (group_starts, group_sizes) = ordering.tied(), ordering.ties()
        pivots = np.repeat(tied[group_starts + group_sizes // 2], group_sizes)
        shifts = _SHIFTS[tied % PERIOD, pivots % PERIOD]
        suffix_ranks, pivot_ranks = (
            self._ranks[_sample_index(suffixes + shifts)] for suffixes in (tied, pivots)
        )
        ordering.refine(np.sign(suffix_ranks - pivot_ranks) + 1, 2)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
