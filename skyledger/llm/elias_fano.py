"""Elias-Fano sequences and an n-gram trie built on them (Pibiri and Venturini 2017).

Both are read in place from a buffer, usually a memory-mapped file, and support vectorized lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, sliding_integers

MISSING = -1


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits are packed contiguously. The high bits are unary-coded: value i sets bit i + its high part.
    The constructor builds the two select indexes for that bit vector; the low bits stay in the buffer.
    """

    def __init__(self, buffer: np.ndarray):
        self._length, self._low_bits = buffer[:16].view("<i8").tolist()
        self._lows = sliding_integers(buffer[16:], 8)
        unary = np.unpackbits(
            buffer[16 + (self._length * self._low_bits + 7) // 8 :], bitorder="little"
        ).view(bool)
        self._highs = _count_preceding_zeros(unary)
        self._bucket_starts = np.append(np.int32(0), _count_preceding_zeros(~unary))

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-decreasing sequence of non-negative 64-bit integers."""
        max_value = int(values.max(initial=0))
        low_bits = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        bits = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8), 1, low_bits, "little"
        )
        # Zero padding terminates the last bucket and keeps an 8-byte read of the last low bits in bounds.
        unary = np.zeros(len(values) + (max_value >> low_bits) + 64, bool)
        unary[(values >> low_bits) + np.arange(len(values))] = True
        header = np.array([len(values), low_bits], "<i8")
        return b"".join(
            [
                header,
                np.packbits(bits, bitorder="little"),
                np.packbits(unary, bitorder="little"),
            ]
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._highs[indices].astype(np.int64) << self._low_bits | self._low(
            indices
        )

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        buckets = np.minimum(targets >> self._low_bits, len(self._bucket_starts) - 2)
        indices = self._bucket_starts[buckets].astype(np.int64)
        ends = self._bucket_starts[buckets + 1]
        pending = np.flatnonzero(indices < ends)
        start = indices[pending]
        end = ends[pending]
        lows = targets[pending] & (1 << self._low_bits) - 1
        # Binary search within each target's bucket, using branchless arithmetic to avoid branch mispredictions.
        while len(pending):
            middle = start + end >> 1
            is_below = self._low(middle) < lows
            start = start + is_below * (middle + 1 - start)
            end = middle + is_below * (end - middle)
            indices[pending] = start
            active = np.flatnonzero(start < end)
            pending = pending[active]
            start = start[active]
            end = end[active]
            lows = lows[active]
        return indices

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth, sorted by parent and word, each with a row of one-byte `codes`.

    `pointers` stores the offset of each parent's first child. `words` stores each word ID plus the last value
    preceding its sibling group, which makes the whole level one monotonic sequence.
    """

    pointers: EliasFano
    words: EliasFano
    codes: np.ndarray

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Look up the child node for each (parent, word ID) by successor search, returning `MISSING` if absent."""
        start = self.pointers[parents]
        end = self.pointers[parents + 1]
        targets = self.words[start] + word_ids
        indices = self.words.successors(targets)
        matches = (
            (indices > start)
            & (indices <= end)
            & (self.words[np.minimum(indices, end)] == targets)
        )
        return np.where(matches, indices - 1, MISSING)


def encode_level(
    n_parents: int, parents: np.ndarray, word_ids: np.ndarray, codes: np.ndarray
) -> list[bytes]:
    """Encode a trie level as byte sections. Nodes must be sorted by parent and by word ID, which is one-based."""
    pointers = lengths_to_offsets(np.bincount(parents, minlength=n_parents))
    last_ids = np.where(np.diff(pointers) > 0, np.append(0, word_ids)[pointers[1:]], 0)
    words = np.append(0, lengths_to_offsets(last_ids)[parents] + word_ids)
    return [
        EliasFano.encode(pointers),
        EliasFano.encode(words),
        codes.astype(np.uint8).tobytes(),
    ]


def serialize_levels(levels: Sequence[list[bytes]]) -> bytes:
    """Serialize trie levels as the section count, the section sizes and then the sections."""
    sections = [section for level in levels for section in level]
    return b"".join([np.array([len(sections), *map(len, sections)], "<i8"), *sections])


def deserialize_levels(buffer: np.ndarray) -> list[Level]:
    """Read the levels from a serialized trie."""
    n_sections = int(buffer[:8].view("<i8")[0])
    header_bytes = 8 * (n_sections + 1)
    sections = np.split(
        buffer[header_bytes:], np.cumsum(buffer[8:header_bytes].view("<i8"))
    )
    levels = []
    for start in range(0, n_sections, 3):
        pointers = EliasFano(sections[start])
        words = EliasFano(sections[start + 1])
        codes = sections[start + 2]
        levels.append(
            Level(
                pointers,
                words,
                codes.reshape(len(words) - 1, len(codes) // max(len(words) - 1, 1)),
            )
        )
    return levels


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Count the zero bits before each set bit."""
    positions = np.flatnonzero(bits)
    return (positions - np.arange(len(positions))).astype(np.int32)
