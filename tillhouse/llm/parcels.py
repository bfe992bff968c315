"""Encode per-word entries as binary shuffle payloads, with one row per destination instead of one per entry.

A larger corpus has more destinations and fewer entries per payload. All of a task's payloads are therefore encoded
and decoded together, so the cost scales with the number of entries rather than the number of payloads.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import counts_to_offsets, run_start_mask

# Integers are encoded as LEB128 varints, seven bits per byte. Each threshold is the first value to need another byte.
_VARINT_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)
_MORE = np.uint8(0x80)
_SEVEN_BITS = np.uint8(0x7F)


class PayloadEncoder:
    """Groups entries into payloads by non-negative destination id, preserving their order within each payload."""

    def __init__(self, destinations: np.ndarray):
        self._order = np.argsort(
            destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
            kind="stable",
        )
        self._firsts = np.flatnonzero(run_start_mask(destinations[self._order]))
        self._offsets = np.append(self._firsts, len(destinations))
        self.destinations = destinations[self._order[self._firsts]].astype(np.int32)

    def hashes(self, values: np.ndarray) -> pa.Array:
        """Encode the entries' 64-bit hashes as one payload per destination."""
        return _to_binary_array(values[self._order], 8 * self._offsets)

    def integers(self, *columns: np.ndarray) -> pa.Array:
        """Encode integer columns as one payload of delta varints per destination. Small deltas take one byte each."""
        zigzag = np.column_stack([self._gaps(column) for column in columns]).ravel()
        byte_offsets = counts_to_offsets(
            np.searchsorted(_VARINT_THRESHOLDS, zigzag, side="right").astype(np.uint8)
            + 1
        )
        data = np.empty(byte_offsets[-1], np.uint8)
        positions = byte_offsets[:-1]
        while len(zigzag):
            has_more = zigzag > _SEVEN_BITS
            data[positions] = zigzag.astype(np.uint8) & _SEVEN_BITS | has_more * _MORE
            zigzag = zigzag[has_more] >> 7
            positions = positions[has_more] + 1
        return _to_binary_array(data, byte_offsets[self._offsets * len(columns)])

    def rows(
        self, schema: pa.Schema, **columns: np.ndarray | pa.Array | pa.Scalar
    ) -> pa.Table:
        """Build a table with one row per destination. Scalars are repeated and omitted columns are null."""
        values = [
            columns.get(field.name, pa.scalar(None, field.type)) for field in schema
        ]
        arrays = [
            (
                pa.repeat(value, len(self.destinations))
                if isinstance(value, pa.Scalar)
                else value
            )
            for value in values
        ]
        return pa.table(arrays, schema=schema)

    def _gaps(self, column: np.ndarray) -> np.ndarray:
        """Delta-encode the values within each payload, then zigzag-encode the deltas."""
        values = column[self._order].astype(np.int64, copy=False)
        deltas = np.diff(values, prepend=0)
        deltas[self._firsts] = values[self._firsts]
        return ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)


def decode_hashes(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decode payloads written by ``PayloadEncoder.hashes`` into a flat array."""
    return _get_bytes_and_offsets(payloads)[0].view(np.uint64)


def decode_integers(
    payloads: pa.ChunkedArray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``PayloadEncoder.integers`` payloads into a (column, entry) matrix and the entry count per payload."""
    data, offsets = _get_bytes_and_offsets(payloads)
    varint_ends = np.flatnonzero(data < _MORE)
    zigzag = data[varint_ends].astype(np.uint64)
    pending = np.flatnonzero(np.roll(data, 1)[varint_ends] >= _MORE)
    lookback = 1
    while len(pending):
        zigzag[pending] = (
            zigzag[pending] << 7 | data[varint_ends[pending] - lookback] & _SEVEN_BITS
        )
        lookback += 1
        pending = pending[data[varint_ends[pending] - lookback] >= _MORE]

    is_negative = zigzag.astype(np.uint8) & 1 == 1
    entry_offsets = np.searchsorted(varint_ends, offsets) // num_columns
    zigzag >>= 1
    deltas = (
        np.invert(zigzag, out=zigzag, where=is_negative)
        .view(np.int64)
        .reshape(-1, num_columns)
    )
    # Subtract the previous payload's total from each first delta so that one cumulative sum decodes all payloads.
    deltas[entry_offsets[1:-1]] -= np.add.reduceat(deltas, entry_offsets[:-1])[:-1]
    return np.cumsum(deltas, axis=0, out=deltas).T, np.diff(entry_offsets)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _get_bytes_and_offsets(payloads: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated payload bytes and the offsets of the payload boundaries."""
    if not len(payloads):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    combined = payloads.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
