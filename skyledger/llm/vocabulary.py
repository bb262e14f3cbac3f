"""Vocabulary building and word id encoding for the language model.

Ids are assigned from 1 in descending frequency order, so a word's count can be looked up by id in a small table. The
vocabulary itself grows with the corpus, so it remains a DataFrame and uses a shuffle join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from skyledger.llm.arrays import pack, unpack
from skyledger.llm.blocks import to_single_row_list, split_into_blocks
from skyledger.llm.tables import ScratchSpace, repartition_if_small, select_texts
from skyledger.llm.tasks import Columns, map_packed_groups, map_partitions
from skyledger.llm.words import WHITESPACE_TRANSLATION, Words
from skyledger.operators.ranking import number_distinct_rows

UNKNOWN_ID = 0
# Words are identified by 64-bit hashes. The hash of the empty word is the end-of-text token.
END_HASH = 0
# Bytes of text in each corpus part passed downstream.
PART_BYTES = 8 << 20
# A prime larger than the number of parts in any block.
_PARTS_PER_BLOCK = 1009


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded training counts: word ids up to `last_ids[i]` occur at least `counts[i]` times.

    A corpus of N tokens has fewer than sqrt(2 N) distinct counts, which bounds the size of this table.
    """

    last_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Unigrams":
        """Build unigram counts from a DataFrame of `word`, `count` and `id`."""
        end_id = F.max(when(col("word") == END_HASH, col("id")).otherwise(UNKNOWN_ID))
        by_count = (
            vocabulary.groupBy("count")
            .agg(F.max("id").alias("last"), end_id.alias("end"))
            .toArrow()
            .sort_by("last")
        )
        last_ids, counts, end_ids = (
            np.append(0, by_count[name].to_numpy()) for name in ("last", "count", "end")
        )
        return cls(last_ids, counts, int(end_ids.max()))

    @property
    def n_tokens(self) -> int:
        """The total number of training tokens."""
        return int(np.diff(self.last_ids) @ self.counts[1:])

    @property
    def n_ids(self) -> int:
        """The number of distinct training tokens, plus one id for out-of-vocabulary words."""
        return int(self.last_ids[-1]) + 1

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's training count."""
        return self.counts[np.searchsorted(self.last_ids, ids)]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's probability with add-one smoothing."""
        return (self.count(ids) + 1) / (self.n_tokens + self.n_ids)


def build_word_blocks(
    docs: DataFrame, is_training: Column, scratch: ScratchSpace
) -> DataFrame:
    """Materialise the corpus as blocks, each with one row of words and training counts, plus one row per layout."""
    df = repartition_if_small(
        select_texts(docs, coalesce(is_training, lit(False)).alias("training"))
    )
    schema = "block long, words array<long>, counts array<long>, doc_ids array<long>, payload binary"
    return scratch.write(map_partitions(df, _build_block_rows, schema))


def count_words(blocks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return `word`, `count` and `id` for every distinct training token."""
    counts = (
        _slots(blocks)
        .filter("count > 0")
        .groupBy("word")
        .agg((-F.sum("count")).alias("rarity"))
    )
    ranked = number_distinct_rows(scratch.write(counts.select("rarity", "word")), "id")
    return ranked.select("word", (-col("rarity")).alias("count"), "id")


def encode_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode the corpus as numbered parts with `doc_ids` and a payload of lengths, training flags and word ids."""
    matched_slots = _slots(blocks).join(vocabulary.select("word", "id"), "word")
    # Split each block's slot-to-id mapping across several rows to keep every row small.
    id_mappings = matched_slots.groupBy("block", spark_partition_id()).agg(
        collect_list("slot").alias("slots"), collect_list("id").alias("ids")
    )
    layouts = blocks.filter("payload IS NOT NULL").select("block", "doc_ids", "payload")
    packed_rows = id_mappings.select("block", "slots", "ids").unionByName(
        layouts, allowMissingColumns=True
    )
    packed_rows = packed_rows.withColumn("is_layout", col("payload").isNotNull())
    return map_packed_groups(
        packed_rows,
        ["block", "is_layout"],
        _resolve_word_ids,
        "part long, doc_ids array<long>, payload binary",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(texts, WHITESPACE_TRANSLATION)
    return (
        pa.array(np.insert(words.hashes.view(np.int64), words.offsets[1:], END_HASH)),
        np.diff(words.offsets) + 1,
    )


def _build_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in split_into_blocks(batches, _tokenize, PART_BYTES):
        counts = np.zeros(len(block.words), np.int64)
        for layout in block.layouts:
            is_training = layout.rows["training"].to_numpy(zero_copy_only=False)
            counts += np.bincount(
                layout.slots[np.repeat(is_training, layout.lengths)],
                minlength=len(counts),
            )
            payload = pack(layout.lengths, is_training.astype(np.uint8), layout.slots)
            yield {
                "block": [block.number],
                "doc_ids": to_single_row_list(layout.rows["doc_id"]),
                "payload": [payload],
            }
        yield {
            "block": [block.number],
            "words": to_single_row_list(block.words),
            "counts": to_single_row_list(pa.array(counts)),
        }


def _slots(blocks: DataFrame) -> DataFrame:
    entries = blocks.select(
        "block", posexplode(arrays_zip("words", "counts")).alias("slot", "entry")
    )
    return entries.select(
        "block",
        "slot",
        col("entry.words").alias("word"),
        col("entry.counts").alias("count"),
    )


def _resolve_word_ids(block: int, parcels: Iterator[dict]) -> Iterator[Columns]:
    word_ids, part_id = np.zeros(0, np.int64), block * _PARTS_PER_BLOCK

    def pad_word_ids(max_slot: int) -> np.ndarray:
        return (
            word_ids
            if max_slot < len(word_ids)
            else np.pad(word_ids, (0, max_slot + 1), constant_values=UNKNOWN_ID)
        )

    for row in parcels:
        if row["is_layout"]:
            lengths, is_training, slots = unpack(row["payload"])
            payload = pack(lengths, is_training, pad_word_ids(slots.max())[slots])
            yield {
                "part": [part_id := part_id + 1],
                "doc_ids": [row["doc_ids"]],
                "payload": [payload],
            }
        else:
            word_ids = pad_word_ids(max(row["slots"]))
            word_ids[row["slots"]] = row["ids"]
