"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer. The result is signed, as in Spark."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sorted_unique_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``(major, minor)`` pairs. ``major`` must be non-negative and fit in 31 bits."""
    minor_order = np.argsort(minor)
    packed = np.sort(major[minor_order].astype(np.int64) << 32 | np.arange(len(minor)))
    major = packed >> 32
    minor = minor[minor_order[packed & 0xFFFFFFFF]]
    unique_indices, _ = find_runs(major, minor)
    return major[unique_indices], minor[unique_indices]
