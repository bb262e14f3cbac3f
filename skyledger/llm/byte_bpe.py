"""Byte-level BPE encoding and decoding. Encoding uses a global shuffle of the distinct words.

1. Texts are exploded into pre-tokens ("words") and their positions, block by block (see `blocks`).
2. Each block's words are hash-partitioned into shards. A shard encodes each distinct word once and joins the
   token ids back to the requesting blocks. A frequent word is shuffled once per block, not per occurrence.
3. The responses are grouped with their block's layouts, which restore the token order.

Each row holds the compressed words of one (block, shard) pair, which keeps both shuffles smaller than the
corpus. A task holds one block or one vocabulary shard in memory at a time.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    unpack,
)
from skyledger.llm.blocks import (
    BLOCK_BYTES,
    to_single_row_list,
    group_by_shard,
    split_into_blocks,
)
from skyledger.llm.merging import MergeRules
from skyledger.llm.tables import (
    ScratchSpace,
    repartition_if_small,
    shuffle_partitions,
    select_texts,
)
from skyledger.llm.tasks import (
    Columns,
    batch_by_size,
    map_packed_groups,
    map_partitions,
    map_slices,
)
from skyledger.llm.words import to_binary_array, hash_spans, text_bytes
from skyledger.sources.filesystem import FileSystem

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
# Each shard processes its requests in batches of this many compressed bytes.
_REQUEST_BYTES = 1 << 19
# Bytes of text per layout. Layouts are reassembled one at a time.
_LAYOUT_BYTES = 1 << 20
# Rows with a non-null shard hold words or their token ids; rows with a null shard are layouts.
_PACKED_SCHEMA = "block long, shard int, doc_ids array<long>, payload binary"
_BLOCK_SORT_KEYS = ["block", "is_layout"]
_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


@dataclass(frozen=True)
class ByteVocabulary:
    """A lookup table from token id to bytes (null for unused ids) and the merge rules derived from it."""

    tokens: pa.Array
    byte_ids: np.ndarray
    rules: MergeRules

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ByteVocabulary":
        """Read a rank file where each line has a Base64-encoded token and its rank, which is also its id."""
        lines = (
            line.split()
            for line in FileSystem(spark, path).read_bytes(path).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        rules = MergeRules(
            (ranks[token[:split_at]], ranks[token[split_at:]], rank, rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            rules,
        )

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as a ragged array of token ids. Words already in the vocabulary skip merging."""
        data, offsets = text_bytes(words)
        vocab_ids = pc.index_in(words, self.tokens).fill_null(-1).to_numpy()
        lengths = np.where(vocab_ids >= 0, 1, np.diff(offsets))
        symbols = self.byte_ids[data[concat_ranges(offsets[:-1], lengths)]]
        offsets = lengths_to_offsets(lengths)
        symbols[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        return self.rules.apply(symbols, offsets)


def encode(
    docs_df: DataFrame,
    vocabulary: ByteVocabulary,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each match of `pattern` in each `text` separately, without special tokens.

    Returns `doc_id`, `n_tokens` and `token_ids` (little-endian unsigned 32-bit integers in one binary value, the
    format training data loaders expect) for every input row, including duplicates and null ids. Null text is
    treated as empty and produces no tokens. Texts are never truncated. Empty input produces an empty result.
    """
    return map_packed_groups(
        _encode_blocks(docs_df, vocabulary, pattern, block_bytes),
        _BLOCK_SORT_KEYS,
        _reassemble,
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode `token_ids` to bytes, returning `doc_id`, `n_tokens`, `token_ids` and `decoded`.

    The lookup table's size is bounded by the vocabulary, so it is broadcast and indexed within each task, which
    preserves token order without a shuffle. Returns one row per input row. Null `token_ids` decode to empty bytes.
    `decoded` is null if any id is unknown or truncated.
    """
    tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    input_df = encoded_df.select(col("doc_id").cast("long"), "token_ids")
    return map_slices(
        input_df,
        lambda batch: _decode_batch(batch, tokens.value),
        _DECODED_SCHEMA,
        2 * _LAYOUT_BYTES,
    )


def round_trip(
    docs_df: DataFrame, vocabulary: ByteVocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode`, using one Python process per task instead of two."""
    tokens = docs_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def reassemble_and_decode(
        block_id: int, parcels: Iterator[dict]
    ) -> Iterator[Columns]:
        return (
            _decode_batch(encoded, tokens.value)
            for encoded in _reassemble(block_id, parcels)
        )

    return map_packed_groups(
        _encode_blocks(docs_df, vocabulary, pattern),
        _BLOCK_SORT_KEYS,
        reassemble_and_decode,
        _DECODED_SCHEMA,
    )


def _encode_blocks(
    docs_df: DataFrame,
    vocabulary: ByteVocabulary,
    pattern: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the layouts of all blocks together with the token ids of their words."""
    spark = docs_df.sparkSession
    scratch = ScratchSpace(docs_df.sparkSession, "bpe")
    explode = partial(
        _emit_layouts_and_requests,
        pattern=pattern,
        shards=shuffle_partitions(spark),
        block_bytes=block_bytes,
    )
    is_layout = col("shard").isNull()
    layouts_df, requests_df = scratch.split(
        map_partitions(
            repartition_if_small(select_texts(docs_df)), explode, _PACKED_SCHEMA
        ),
        is_layout,
    )
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    responses_df = scratch.write(
        map_packed_groups(
            requests_df,
            ["shard"],
            partial(_encode_shard, vocabulary=broadcast_vocab),
            _PACKED_SCHEMA,
        )
    )
    scratch.drop(requests_df)
    return responses_df.unionByName(layouts_df).withColumn("is_layout", is_layout)


def _decode_batch(encoded: Columns | pa.RecordBatch, tokens: pa.Array) -> Columns:
    packed = encoded["token_ids"].fill_null(b"")
    is_aligned = pc.binary_length(packed).to_numpy() % ID_TYPE.itemsize == 0
    data, offsets = text_bytes(pc.if_else(is_aligned, packed, b""))
    ids = data.view(ID_TYPE)
    offsets = offsets // ID_TYPE.itemsize
    token_bytes = tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    decoded = pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")
    return {
        "doc_id": encoded["doc_id"],
        "n_tokens": np.diff(offsets),
        "token_ids": encoded["token_ids"],
        "decoded": pc.if_else(is_aligned, decoded, None),
    }


def _emit_layouts_and_requests(
    batches: Iterator[pa.RecordBatch], pattern: str, shards: int, block_bytes: int
) -> Iterator[Columns]:
    find_all = partial(regex.compile(pattern).findall, concurrent=False)

    def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = [find_all(text or "") for text in texts.to_pylist()]
        return pa.array(list(chain.from_iterable(matches)), pa.string()), np.array(
            list(map(len, matches))
        )

    for block in split_into_blocks(batches, pre_tokenize, _LAYOUT_BYTES, block_bytes):
        data, offsets = text_bytes(block.words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        requests = {
            shard: pack(
                np.diff(slots, prepend=0),
                lengths[slots],
                data[concat_ranges(starts[slots], lengths[slots])],
            )
            for shard, slots in group_by_shard(
                hash_spans(data, starts, lengths) % shards
            )
        }
        yield {
            "block": [block.number] * len(requests),
            "shard": list(requests),
            "payload": list(requests.values()),
        }
        for layout in block.layouts:
            doc_ids = to_single_row_list(layout.rows["doc_id"])
            yield {
                "block": [block.number],
                "doc_ids": doc_ids,
                "payload": [pack(layout.lengths, layout.slots)],
            }


def _encode_shard(
    shard: int, requests: Iterator[dict], vocabulary: Broadcast
) -> Iterator[Columns]:
    cached_words = pa.array([], pa.binary())
    ids = np.zeros(0, np.int32)
    id_offsets = np.zeros(1, np.int64)
    for batch in batch_by_size(
        requests, lambda request: len(request["payload"]), _REQUEST_BYTES
    ):
        slot_deltas, requested_words = zip(
            *(_unpack_request(request["payload"]) for request in batch)
        )
        # Cached words keep their dictionary indices; new words are appended after them.
        encoded = pa.concat_arrays([cached_words, *requested_words]).dictionary_encode()
        new_ids, new_offsets = vocabulary.value.encode_words(
            encoded.dictionary[len(cached_words) :]
        )
        ids = np.append(ids, new_ids)
        id_offsets = np.append(id_offsets, id_offsets[-1] + new_offsets[1:])
        word_indices = np.split(
            encoded.indices.to_numpy()[len(cached_words) :],
            np.cumsum([len(words) for words in requested_words]),
        )
        cached_words, responses = encoded.dictionary, []
        for deltas, indices in zip(slot_deltas, word_indices):
            lengths = id_offsets[indices + 1] - id_offsets[indices]
            responses.append(
                pack(deltas, lengths, ids[concat_ranges(id_offsets[indices], lengths)])
            )
        yield {
            "block": [request["block"] for request in batch],
            "shard": [shard] * len(batch),
            "payload": responses,
        }


def _unpack_request(payload: bytes) -> tuple[np.ndarray, pa.Array]:
    slot_deltas, lengths, data = unpack(payload)
    return slot_deltas, to_binary_array(
        data.astype(np.uint8), lengths_to_offsets(lengths)
    )


def _reassemble(_: int, parcels: Iterator[dict]) -> Iterator[Columns]:
    responses = [[np.zeros(0, np.int64)] * 3]
    ids = None
    for row in parcels:
        if not row["is_layout"]:
            slot_deltas, lengths, word_token_ids = unpack(row["payload"])
            responses.append([np.cumsum(slot_deltas), lengths, word_token_ids])
            continue
        if ids is None:
            response_slots, lengths, ids = map(np.concatenate, zip(*responses))
            slot_order = np.argsort(response_slots)
            starts = lengths_to_offsets(lengths)[slot_order]
            lengths = lengths[slot_order]
            ids = ids.astype(ID_TYPE)
        n_words, slots = unpack(row["payload"])
        n_tokens = row_sums(lengths[slots], lengths_to_offsets(n_words))
        token_ids = to_binary_array(
            ids[concat_ranges(starts[slots], lengths[slots])],
            ID_TYPE.itemsize * lengths_to_offsets(n_tokens),
        )
        yield {"doc_id": row["doc_ids"], "n_tokens": n_tokens, "token_ids": token_ids}
