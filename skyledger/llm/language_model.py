"""Train a trigram language model on a full corpus and score texts with it.

The model retains every observed word, bigram and trigram. It is stored as a folder with the vocabulary and
Elias-Fano trie shards, whose number grows with the corpus (see `trigram_shards`). No task holds more than one trie:
trigrams are packed by corpus part and shuffled to their shard, and partial scores are shuffled back.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.llm.arrays import (
    HashIndex,
    hash_combine,
    lengths_to_offsets,
    pack,
    offsets_to_row_ids,
    row_sums,
    run_offsets,
    unpack,
)
from skyledger.llm.blocks import to_single_row_list, group_by_shard
from skyledger.llm.tables import ScratchSpace, shuffle_partitions
from skyledger.llm.tasks import (
    Columns,
    batch_by_size,
    map_packed_groups,
    map_partitions,
)
from skyledger.llm.trigram_shards import UNITS_PER_LOG10, Trigrams, TrigramShards
from skyledger.llm.vocabulary import (
    UNKNOWN_ID,
    Unigrams,
    encode_word_ids,
    count_words,
    build_word_blocks,
)
from skyledger.sources.filesystem import FileSystem

SHARD_TOKENS = 1 << 20
# A word pair needs at least this fraction of all tokens to be a hot key, so there are at most 4,096 hot pairs.
HOT_PAIR_FRACTION = 1 / 4096
_PACKED_SCHEMA = "part long, shard long, payload binary"
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained trigram model. Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token."""

    vocabulary: DataFrame
    shards: TrigramShards

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by `train`."""
        folder = FileSystem(spark, folder).absolute(folder)
        metadata = json.loads(
            FileSystem(spark, folder).read_text(f"{folder}/model.json")
        )
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        hot_pairs = np.array(metadata["hot_pairs"], np.int64).reshape(-1, 3)
        return cls(
            vocabulary,
            TrigramShards(
                folder, metadata["shards"], Unigrams.of(vocabulary), hot_pairs
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each (`doc_id`, `text`) row.

        `score` is the text's log10 probability, `base_score` is the same under an add-one smoothed unigram model,
        and `n_known` counts in-vocabulary tokens. Null text is treated as empty and has only the end token. Texts
        are never truncated, and duplicate rows and null IDs are preserved. Empty input yields an empty result.
        """
        scratch = ScratchSpace(docs.sparkSession, "scoring")
        blocks = build_word_blocks(docs, lit(False), scratch)
        parts = scratch.write(encode_word_ids(blocks, self.vocabulary))
        scratch.drop(blocks)
        return _score(parts, self.shards).drop("training")


def train(
    docs: DataFrame, training: Column, folder: str, shard_tokens: int = SHARD_TOKENS
) -> tuple[LanguageModel, DataFrame]:
    """Train on rows where `training` is true and write the model to a new `folder` accessible to all executors.

    Returns the model and a lazy DataFrame of its `score` output for all `docs`, plus a `training` column.
    Rows are not deduplicated. With no training rows, every token is unknown and has probability 1.
    Each shard gets about `shard_tokens` tokens, and building it takes roughly 200 bytes of memory per token.
    """
    spark = docs.sparkSession
    scratch = ScratchSpace(docs.sparkSession, "training")
    folder = FileSystem(spark, folder).absolute(folder)
    blocks = build_word_blocks(docs, training, scratch)
    count_words(blocks, scratch).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    parts = scratch.write(encode_word_ids(blocks, vocabulary))
    scratch.drop(blocks)

    unigrams = Unigrams.of(vocabulary)
    n_partitions = shuffle_partitions(spark)
    n_shards = n_partitions * max(
        math.ceil(unigrams.n_tokens / shard_tokens / n_partitions), 1
    )
    shards = TrigramShards(
        folder, n_shards, unigrams, _find_hot_pairs(parts, unigrams.n_tokens, n_shards)
    )
    broadcast_shards = spark.sparkContext.broadcast(shards)
    trigram_counts = map_partitions(
        parts.select("part", "payload"),
        partial(_count_trigrams, shards=broadcast_shards),
        _PACKED_SCHEMA,
    )
    # Add an empty payload per shard so that shards without trigrams still get a trie.
    empty_payload = lit(pack(*np.zeros((4, 0), np.int64)))
    trigram_counts = trigram_counts.union(
        spark.range(0, n_shards, 1, 1).select(lit(0), "id", empty_payload)
    )
    shard_stats = map_packed_groups(
        trigram_counts,
        ["shard"],
        partial(_build_shard, shards=broadcast_shards),
        "n_grams long, n_bytes long",
    )
    n_grams, n_bytes = scratch.write(shard_stats).groupBy().sum().first()
    metadata = {
        "shards": n_shards,
        "hot_pairs": shards.hot_pairs.tolist(),
        "n_grams": n_grams,
        "n_bytes": n_bytes,
    }
    FileSystem(spark, folder).create_text(f"{folder}/model.json", json.dumps(metadata))
    return LanguageModel(vocabulary, shards), _score(parts, shards)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _training_trigrams(part: dict) -> Trigrams:
    lengths, training, ids = unpack(part["payload"])
    return Trigrams.of_texts(
        ids[np.repeat(training > 0, lengths)], lengths[training > 0]
    )


def _unique_with_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the count for each distinct key."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    return order[offsets[:-1]], np.diff(offsets)


def _find_hot_pairs(parts: DataFrame, n_tokens: int, n_shards: int) -> np.ndarray:
    """Find word pairs that would skew a shard: collect frequent candidates per part, then count them exactly."""
    schema = "word long, previous long, count long"

    def count_frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for trigrams in map(_training_trigrams, _iter_rows(batches)):
            keys, counts = np.unique(trigrams.pairs, return_counts=True)
            yield count_pairs(
                trigrams,
                HashIndex(keys[counts >= HOT_PAIR_FRACTION * len(trigrams.word)]),
            )

    def count_pairs(trigrams: Trigrams, pair_index: HashIndex) -> Columns:
        rows = np.flatnonzero(pair_index.find(trigrams.pairs) >= 0)
        indices, counts = _unique_with_counts(trigrams.pairs[rows])
        return {
            "word": trigrams.word[rows[indices]],
            "previous": trigrams.previous[rows[indices]],
            "count": counts,
        }

    def collect_totals(partial_counts: DataFrame, min_count: float) -> np.ndarray:
        totals = partial_counts.groupBy("word", "previous").agg(
            F.sum("count").alias("count")
        )
        return np.array(
            sorted(totals.filter(col("count") >= min_count).collect()), np.int64
        ).reshape(-1, 3)

    payloads = parts.select("payload")
    hot_pairs = collect_totals(
        map_partitions(payloads, count_frequent_pairs, schema),
        n_tokens * max(HOT_PAIR_FRACTION, 1 / (2 * n_shards)),
    )
    if not len(hot_pairs):
        return hot_pairs
    hot_pair_index = HashIndex(hash_combine(hot_pairs[:, 0], hot_pairs[:, 1]))

    def recount_hot_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            count_pairs(trigrams, hot_pair_index)
            for trigrams in map(_training_trigrams, _iter_rows(batches))
        )

    return collect_totals(map_partitions(payloads, recount_hot_pairs, schema), 0)


def _build_packed_rows(part: int, payloads: dict[int, bytes]) -> Columns:
    return {
        "part": [part] * len(payloads),
        "shard": list(payloads),
        "payload": list(payloads.values()),
    }


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], shards: Broadcast
) -> Iterator[Columns]:
    for part in _iter_rows(batches):
        trigrams = _training_trigrams(part)
        indices, counts = _unique_with_counts(
            hash_combine(trigrams.pairs, trigrams.before)
        )
        trigrams = Trigrams(*trigrams.columns(indices))
        shard_groups = group_by_shard(shards.value.shard_of(trigrams))
        yield _build_packed_rows(
            part["part"],
            {
                shard: pack(*trigrams.columns(rows), counts[rows])
                for shard, rows in shard_groups
            },
        )


def _build_shard(
    shard: int, parcels: Iterator[dict], shards: Broadcast
) -> Iterator[Columns]:
    count_batches = batch_by_size(
        (unpack(row["payload"]) for row in parcels),
        lambda columns: len(columns[0]),
        2 * SHARD_TOKENS,
    )
    n_grams, n_bytes = shards.value.build(
        shard, (list(map(np.concatenate, zip(*batch))) for batch in count_batches)
    )
    yield {"n_grams": [n_grams], "n_bytes": [n_bytes]}


def _score(parts: DataFrame, shards: TrigramShards) -> DataFrame:
    broadcast_shards = parts.sparkSession.sparkContext.broadcast(shards)
    requests = map_partitions(
        parts.select("part", "payload"),
        partial(_emit_score_requests, shards=broadcast_shards),
        _PACKED_SCHEMA,
    )
    partial_scores = map_packed_groups(
        requests,
        ["shard"],
        partial(_score_shard_requests, shards=broadcast_shards),
        "part long, payload binary",
    )
    schema = f"part long, docs array<struct<{_SCORES_SCHEMA}>>"
    unigram_scores = map_partitions(
        parts, partial(_score_by_unigrams, shards=broadcast_shards), schema
    )
    return map_packed_groups(
        partial_scores.unionByName(unigram_scores, allowMissingColumns=True),
        ["part"],
        _sum_partial_scores,
        _SCORES_SCHEMA,
    )


def _emit_score_requests(
    batches: Iterator[pa.RecordBatch], shards: Broadcast
) -> Iterator[Columns]:
    """Emit one request per part and shard, with trigrams in document order and per-document trigram counts."""
    for part in _iter_rows(batches):
        lengths, _, ids = unpack(part["payload"])
        trigrams, doc_indices = Trigrams.of_texts(ids, lengths), offsets_to_row_ids(
            lengths_to_offsets(lengths)
        )
        payloads = {
            shard: pack(
                *trigrams.columns(rows),
                np.bincount(doc_indices[rows], minlength=len(lengths)),
            )
            for shard, rows in group_by_shard(shards.value.shard_of(trigrams))
        }
        yield _build_packed_rows(part["part"], payloads)


def _score_shard_requests(
    shard: int, parcels: Iterator[dict], shards: Broadcast
) -> Iterator[Columns]:
    trie = shards.value.open(shard)
    for request in parcels:
        *columns, lengths = unpack(request["payload"])
        sums = row_sums(
            shards.value.log_probabilities(trie, Trigrams(*columns)),
            lengths_to_offsets(lengths),
        )
        yield {
            "part": [request["part"]],
            "payload": [pack(np.maximum(sums, 0), np.maximum(-sums, 0))],
        }


def _score_by_unigrams(
    batches: Iterator[pa.RecordBatch], shards: Broadcast
) -> Iterator[Columns]:
    for part in _iter_rows(batches):
        lengths, training, ids = unpack(part["payload"])
        docs = {
            "doc_id": pa.array(part["doc_ids"], pa.int64()),
            "training": training > 0,
            "n_tokens": lengths,
            "n_known": row_sums(
                ids != UNKNOWN_ID, lengths_to_offsets(lengths), np.int64
            ),
            "base_score": row_sums(
                np.log10(shards.value.unigrams.probability(ids)),
                lengths_to_offsets(lengths),
            ),
            "score": np.zeros(len(lengths)),
        }
        yield {
            "part": [part["part"]],
            "docs": to_single_row_list(pa.record_batch(docs).to_struct_array()),
        }


def _sum_partial_scores(_: int, parcels: Iterator[dict]) -> Iterator[Columns]:
    total, docs = 0, []
    for row in parcels:
        if row["payload"] is None:
            docs = row["docs"]
        else:
            positive_parts, negative_parts = unpack(row["payload"])
            total += positive_parts - negative_parts
    yield {name: [doc[name] for doc in docs] for name in docs[0]} | {
        "score": total / UNITS_PER_LOG10
    }
