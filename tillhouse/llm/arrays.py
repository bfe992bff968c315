"""NumPy helpers for executor-side code: ragged ranges, hashing and integer compression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length appended."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its positions in ascending order. Values must be non-negative integers."""
    if len(values):
        order = np.argsort(
            values.astype(np.min_scalar_type(values.max())), kind="stable"
        )
        for positions in np.split(
            order, np.flatnonzero(run_start_mask(values[order]))[1:]
        ):
            yield int(values[positions[0]]), positions


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uniformly distributed unsigned values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def pack_int_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns using delta and zigzag encoding, byte shuffling and Zstandard.

    Takes a byte per value or less when adjacent values are close.
    """
    deltas = np.diff(np.stack(columns).astype(np.int64, copy=False), prepend=0)
    zigzag = ((deltas << 1) ^ (deltas >> 63)).astype("<i8", copy=False)
    byte_planes = zigzag.view(np.uint8).reshape(*deltas.shape, 8).transpose(2, 0, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_int_columns(payload: bytes, num_columns: int) -> np.ndarray:
    """Decode the output of ``pack_int_columns`` into a matrix with one row per original column."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(8, -1)
    zigzag = byte_planes.T.ravel().view("<u8").reshape(num_columns, -1)
    return np.cumsum((zigzag >> 1) ^ -(zigzag & 1), axis=1).view(np.int64)
