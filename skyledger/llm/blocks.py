"""Map-side pre-aggregation of corpus words before a shuffle.

Shuffling one row per word occurrence moves many times the size of the corpus and causes skew, since all
occurrences of a frequent word go to one task. Instead, each task first groups its documents into blocks and
dictionary-encodes them. A block stores each distinct word once, at a dictionary index called a *slot*, and records
word order in a *layout*: a sequence of slots per document. Only the dictionaries are shuffled by word. Block
boundaries depend on row order, so blocks must be materialized to a table before their dictionaries and layouts
are processed separately.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from skyledger.llm.arrays import run_offsets
from skyledger.llm.tasks import batch_by_size, release_memory, slice_batches

# Larger blocks deduplicate more words but use more memory.
BLOCK_BYTES = 40 << 20
# A prime larger than any task's block count, so block ids are evenly distributed under any modulus.
_BLOCKS_PER_TASK = 1_000_003

# Splits texts into a flat array of words and a word count per text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class BlockLayout:
    """A batch of a block's documents, with the text column replaced by a ragged array of word slots."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    slots: np.ndarray


@dataclass(frozen=True)
class Block:
    """A word dictionary indexed by slot, plus its layouts. Frequent words get low slots, which compress well."""

    number: int
    words: pa.Array
    layouts: list[BlockLayout]


@dataclass(frozen=True)
class _EncodedSlice:
    """A small batch of documents whose text is retained only as words encoded with a local dictionary."""

    rows: pa.RecordBatch
    text_bytes: int
    words: pa.DictionaryArray
    lengths: np.ndarray


def split_into_blocks(
    batches: Iterator[pa.RecordBatch],
    splitter: Splitter,
    layout_bytes: int,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Block]:
    """Group a task's documents into blocks with ids that are unique across tasks. Sizes are in bytes of text."""

    def encode_slice(batch: pa.RecordBatch) -> _EncodedSlice:
        words, lengths = splitter(batch["text"])
        # `take` copies the rows, so the buffer they share with the text column can be freed.
        rows = batch.drop_columns("text").take(np.arange(len(batch)))
        return _EncodedSlice(rows, batch.nbytes, words.dictionary_encode(), lengths)

    for index, slices in enumerate(
        batch_by_size(
            map(encode_slice, slice_batches(batches)),
            attrgetter("text_bytes"),
            block_bytes,
        )
    ):
        block = _build_block(
            TaskContext.get().partitionId() * _BLOCKS_PER_TASK + index,
            slices,
            layout_bytes,
        )
        slices.clear()
        release_memory()
        yield block


def to_single_row_list(values: pa.Array) -> pa.Array:
    """Wrap all values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard with its indices in `shards`, in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shards[order])
    for start, end in zip(offsets, offsets[1:]):
        yield int(shards[order[start]]), order[start:end]


def _build_block(
    block_id: int, chunks: list[_EncodedSlice], layout_bytes: int
) -> Block:
    encoded = (
        pa.chunked_array([chunk.words.dictionary for chunk in chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    code_maps = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(chunk.words.dictionary) for chunk in chunks]),
    )
    counts = np.zeros(len(encoded.dictionary), np.int64)
    for chunk, code_map in zip(chunks, code_maps):
        counts[code_map] += np.bincount(chunk.words.indices)
    frequency_order = np.argsort(-counts, kind="stable")
    code_to_slot = np.argsort(frequency_order).astype(np.int32)
    layouts = []
    for batch in batch_by_size(
        zip(chunks, code_maps), lambda pair: pair[0].text_bytes, layout_bytes
    ):
        rows = pa.concat_batches([chunk.rows for chunk, _ in batch])
        slots = [
            code_to_slot[code_map][chunk.words.indices.to_numpy()]
            for chunk, code_map in batch
        ]
        layouts.append(
            BlockLayout(
                rows,
                np.concatenate([chunk.lengths for chunk, _ in batch]),
                np.concatenate(slots),
            )
        )
    return Block(block_id, encoded.dictionary.take(frequency_order), layouts)
