"""Vectorized tokenization of text batches into word and shingle hashes, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    sliding_integers,
)

SPACE = ord(" ")
_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps the separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary column as a ragged array. The column must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text, treating nulls as empty strings."""
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    byte_windows = sliding_integers(np.append(data, np.zeros(8, np.uint8)), 8)
    hashes = mix64(byte_windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(
        np.ones_like(extra_chunk_counts), extra_chunk_counts
    )
    masks = _BYTE_MASKS[
        np.minimum(
            np.repeat(lengths[long_spans], extra_chunk_counts) - chunk_offsets, 8
        )
    ]
    chunks = (
        byte_windows[np.repeat(starts[long_spans], extra_chunk_counts) + chunk_offsets]
        & masks
    )
    hashes[long_spans] += row_sums(
        mix64(chunks ^ mix64(chunk_offsets)), lengths_to_offsets(extra_chunk_counts)
    )
    return mix64(hashes + lengths.astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: a ragged array of word hashes and each word's byte range in `data`."""

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using a table from `build_translation_table`. A null text yields no words."""
        data, text_starts = text_bytes(wrap_texts(texts, "", " "))
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        starts, ends = (
            np.flatnonzero(np.diff(data != SPACE, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            hash_spans(data, starts, ends - starts),
            offsets,
            data,
            text_starts,
            starts,
            ends,
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `size`-word shingles, in order, as a ragged array.

        A text with at least one but fewer than `size` words yields a single shingle.
        """
        n_words = np.diff(self.offsets)
        shingle_counts = np.where(n_words >= size, n_words - size + 1, n_words > 0)
        # Zero-pad each text so that a short text's only shingle does not include words from the next text.
        padded = np.insert(self.hashes, np.repeat(self.offsets[1:], size), 0)
        rolling_hashes = padded[:-size].copy()
        for step in range(1, size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[step : step - size]
        padded_starts = self.offsets[:-1] + size * np.arange(len(shingle_counts))
        return mix64(
            rolling_hashes[concat_ranges(padded_starts, shingle_counts)]
        ), lengths_to_offsets(shingle_counts)
