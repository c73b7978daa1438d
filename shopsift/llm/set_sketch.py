"""SetSketch (Ertl, 2021): a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element seeds an increasing sequence of points with exponentially distributed gaps, and each point is assigned
to a random register. A register stores the quantised negative logarithm of its minimum point. The probability that
two sets agree on a register approximates their Jaccard similarity, and the sketch of a union is the element-wise
maximum of the two sketches.
"""

from __future__ import annotations

import numpy as np

from shopsift.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_parent_indices

NUM_REGISTERS = 128
# With this base and rate, 16-bit registers are enough for sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0

# Points use fixed-point arithmetic so that their sums do not depend on batching.
_FIXED_POINT_SCALE = 2.0**40
_NO_POINT = np.iinfo(np.int64).max
_ELEMENTS_PER_BATCH = 1 << 18
_POINTS_PER_BATCH = 1 << 13


def build_sketches(elements: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set from the sets' concatenated 64-bit hashes. Empty sets produce zeros."""
    registers = np.zeros((len(set_sizes), NUM_REGISTERS), "<u2")
    set_idx = lengths_to_parent_indices(set_sizes)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        chunk = slice(start, start + _ELEMENTS_PER_BATCH)
        minima = _compute_register_minima(
            elements[chunk], set_idx[chunk], len(set_sizes)
        )
        levels = np.floor(
            1
            - np.log((minima + 0.5) / (_FIXED_POINT_SCALE * RATE * NUM_REGISTERS))
            / np.log(BASE)
        )
        registers = merge_sketches(
            registers,
            np.where(minima == _NO_POINT, 0, levels.clip(0, 0xFFFF)).astype("<u2"),
        )
    return registers


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard estimate for each pair of sketches. Both sets must be non-empty."""
    num_greater = (left > right).sum(axis=1)
    num_less = (left < right).sum(axis=1)
    left_share = left_size / (left_size + right_size)
    right_share = right_size / (left_size + right_size)

    def prob_greater_register(exclusive_share: np.ndarray) -> np.ndarray:
        """Return the probability that a set has the greater register, given the share of the union unique to it."""
        return np.maximum(
            -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE), 1e-300
        )

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        p_greater = prob_greater_register(left_share - right_share * similarity)
        p_less = prob_greater_register(right_share - left_share * similarity)
        return (
            num_greater * np.log(p_greater)
            + num_less * np.log(p_less)
            + (NUM_REGISTERS - num_greater - num_less) * np.log1p(-p_greater - p_less)
        )

    # The log-likelihood is concave, so bisect on the sign of its slope to find the maximum.
    low = np.zeros(len(num_greater))
    high = np.minimum(left_share / right_share, right_share / left_share)
    for _ in range(14):
        middle, step = (low + high) / 2, (high - low) / 64
        is_increasing = log_likelihood(middle + step) > log_likelihood(middle - step)
        low = np.where(is_increasing, middle - step, low)
        high = np.where(is_increasing, high, middle + step)
    return (low + high) / 2


def _compute_register_minima(
    seeds: np.ndarray, set_idx: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return each register's minimum point. An element stops sampling once it cannot lower any of its set's minima."""
    minima = np.full((num_sets, NUM_REGISTERS), _NO_POINT)
    last_points = np.zeros(len(seeds), np.int64)
    while len(seeds):
        num_draws = min(max(_POINTS_PER_BATCH // len(seeds), 1), NUM_REGISTERS)
        states = (
            seeds + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        draws = mix64(states)
        gaps = (np.log(((draws >> 11) + 0.5) / 2.0**53) * -_FIXED_POINT_SCALE).astype(
            np.int64
        )
        points = last_points + (gaps if num_draws == 1 else np.cumsum(gaps, axis=0))
        register_idx = set_idx * NUM_REGISTERS + (draws & NUM_REGISTERS - 1).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
        active_idx = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        seeds = states[-1, active_idx]
        set_idx = set_idx[active_idx]
        last_points = points[-1, active_idx]
    return minima
