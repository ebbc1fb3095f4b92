"""Hashing and ragged-array helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. The mapping is bijective, so it has no collisions."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Unsigned sums wrap around on overflow."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(prefix_sums[offsets])


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute an order-sensitive hash of each run of hashes. Runs may overlap or vary in length."""
    positions = (concat_ranges(0, lengths) + (seed << 32)).astype(np.uint64)
    terms = hash_int64(
        hashes[concat_ranges(starts, lengths)] + positions * GOLDEN_RATIO_64
    )
    return run_sums(terms, lengths_to_offsets(lengths))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and the length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.diff(starts, append=len(values))


def positions_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group indices by key, in ascending order. Keys must be small non-negative integers."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    unique_keys, counts = run_length_encode(keys[order])
    return zip(
        unique_keys.tolist(), np.split(order, np.cumsum(counts))[:-1], strict=True
    )
