"""NumPy helpers for ragged arrays, stored as a flat array with one contiguous run of values per row."""

from collections.abc import Iterator

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:], dtype=np.int64)
    return offsets


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length key arrays changes value, including index 0."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of 64-bit integers, more than twice as fast as NumPy's on hashes.

    Sorting values is much faster than sorting indices, so the low bits of each key are replaced with its index.
    This leaves the keys nearly sorted, and a merge sort then finishes in one pass.
    """
    max_magnitude = max(int(keys.max(initial=0)), ~int(keys.min(initial=0)))
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys << 63 - max_magnitude.bit_length()
    order &= ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    return order[np.argsort(keys[order], kind="stable")]


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of a 64-bit integer array and each key's index into them."""
    order = stable_argsort(keys)
    is_first = np.ones(len(keys), bool)
    sorted_keys = keys[order]
    inverse = np.empty(len(keys), np.int32)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return sorted_keys[is_first], inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
