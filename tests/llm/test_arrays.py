"""Test the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import HashIndex, pack, unpack
from skyledger.llm.tasks import slice_batches
from skyledger.llm.words import WHITESPACE_TRANSLATION, Words

INTEGER_LISTS = st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=40)


@settings(deadline=None)
@given(st.lists(INTEGER_LISTS, max_size=3))
def test_pack_unpack_round_trip(columns):
    unpacked = unpack(pack(*(np.array(column, np.int64) for column in columns)))
    assert [column.tolist() for column in unpacked] == columns


def test_hash_index_finds_only_indexed_keys():
    values = np.unique(np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64))
    positions = HashIndex(values[::2]).find(values)
    assert (positions[::2] == np.arange(len(positions[::2]))).all() and (
        positions[1::2] == -1
    ).all()
    assert (HashIndex(values[:0]).find(values) == -1).all()


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb\x00é \n", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, size):
    hashes, offsets = Words.of(
        pa.array(texts, pa.string()), WHITESPACE_TRANSLATION
    ).shingles(size)
    words = [re.findall(r"[^ \n]+", (text or "").lower()) for text in texts]
    expected = [
        [
            tuple(row[start : start + size])
            for start in range(max(len(row) - size + 1, bool(row)))
        ]
        for row in words
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for row in expected for shingle in row]
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_slice_batches_preserves_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "de", "fg", "hi"]})
    assert [chunk["text"].to_pylist() for chunk in slice_batches([batch], 4)] == [
        ["ab", None],
        ["c" * 50],
        ["de", "fg"],
        ["hi"],
    ]
