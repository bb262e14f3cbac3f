"""Ragged array, hashing and integer packing utilities for use within a single task.

A ragged array is a flat array together with `offsets`: row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

import struct

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_COLUMN_HEADER = struct.Struct("<IB")
_PLANE_HEADER = struct.Struct("<I")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random permutation of the 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix64(first.astype(np.uint64) * GOLDEN_RATIO_64 + second.astype(np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    flat: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype or flat.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(flat, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def to_ragged(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to a ragged array. Null lists become empty rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def sliding_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view where element i is `data[i:i + width]` read as a little-endian integer."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=(1,))


def pack(*columns: np.ndarray) -> bytes:
    """Compress non-negative integer columns one byte plane at a time, so small values take little space."""
    parts = []
    for column in columns:
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        parts.append(_COLUMN_HEADER.pack(len(column), width))
        for plane in range(width):
            compressed = pa.compress(
                (column >> 8 * plane).astype(np.uint8), "zstd", asbytes=True
            )
            parts += [_PLANE_HEADER.pack(len(compressed)), compressed]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack` into 64-bit integer columns."""
    reader, columns = pa.BufferReader(packed), []
    while header := reader.read(_COLUMN_HEADER.size):
        length, width = _COLUMN_HEADER.unpack(header)
        planes = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            (size,) = _PLANE_HEADER.unpack(reader.read(_PLANE_HEADER.size))
            planes[:, plane] = np.frombuffer(
                pa.decompress(reader.read_buffer(size), length, "zstd"), np.uint8
            )
        columns.append(planes.view("<i8").ravel())
    return columns


class HashIndex:
    """Open-addressing hash table for vectorized lookups in a fixed set of distinct integer keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.asarray(keys).astype(np.uint64)
        self._bits = max(len(keys).bit_length() + 3, 16)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self.keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value in `keys`, or -1 if it is not found."""
        values = values.astype(np.uint64, copy=False)
        slots = self._home(values)
        indices = self._slots[slots]
        pending = np.flatnonzero(indices >= 0)
        while len(pending := pending[self.keys[indices[pending]] != values[pending]]):
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            indices[pending] = self._slots[slots[pending]]
            pending = pending[indices[pending] >= 0]
        return indices

    def _home(self, values: np.ndarray) -> np.ndarray:
        return (values * GOLDEN_RATIO_64 >> 64 - self._bits).view(np.int64)
