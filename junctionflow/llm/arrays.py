"""Small numpy helpers for ragged and sorted arrays."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans between consecutive offsets. An empty run sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit keys. Fastest when the keys differ in their high bits.

    Sorting values is faster than argsort, so each key's low bits are replaced with its index.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=keys.dtype)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    reordered_keys = keys[order]
    if (reordered_keys[1:] < reordered_keys[:-1]).any():
        return order[np.argsort(reordered_keys, kind="stable")]
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    shifted = values >> 30
    mixed = values ^ shifted
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= np.right_shift(mixed, 27, out=shifted)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= np.right_shift(mixed, 31, out=shifted)
    return mixed
