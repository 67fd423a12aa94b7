"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    ranges = np.repeat(starts - offsets[:-1], sizes)
    ranges += np.arange(offsets[-1])
    return ranges


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``. Empty lists yield 0, and booleans are cast to integers."""
    results = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    results[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=results.dtype
    )
    return results


def argmax_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index into ``values`` of the first maximum of each non-empty list."""
    sizes = np.diff(offsets)
    max_indices = np.flatnonzero(
        values == np.repeat(reduce_lists(np.maximum, values, offsets), sizes)
    )
    return max_indices[np.searchsorted(max_indices, offsets[:-1][sizes > 0])]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion index in the sorted ``keys``, and whether it was found."""
    indices = np.searchsorted(keys, targets)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == targets[found]
    return indices, found


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
