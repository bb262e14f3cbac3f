"""Token counting for SentencePiece BPE models, with merges vectorised over all pre-tokens in a batch.

The job is a single narrow transformation with no shuffle. Only the merge rules are broadcast, and their size
is fixed by the vocabulary.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import lengths_to_offsets, row_sums
from skyledger.llm.merging import MergeRules
from skyledger.llm.tables import repartition_if_small, select_texts
from skyledger.llm.tasks import Columns, map_slices
from skyledger.llm.words import SPACE, to_binary_array, wrap_texts, text_bytes
from skyledger.sources.filesystem import FileSystem

SPACE_MARK = "\u2581"
# Pre-tokens are deduplicated within a batch before merging, so large batches save work.
BATCH_BYTES = 8 << 20
# A character's symbol id is its code point; ids for multi-character pieces start here.
_FIRST_PIECE = sys.maxunicode + 1
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)
# Detects unsupported models: it tokenises differently under other normalisations, whitespace rules and model types.
_PROBE_TEXT = "  Unquestionably  the \ufb01rst \uff21\u00a0tokenisations,\t<s>disestablishment 2048\n\U0001f9ff\U00013000 "


@dataclass(frozen=True)
class PieceModel:
    """BPE merge rules and each symbol's token count: 1 for a vocabulary piece, otherwise its UTF-8 byte length."""

    rules: MergeRules
    costs: np.ndarray

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no normalisation; raise `ValueError` for unsupported models."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
        }
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(len(processor))],
            return_inverse=True,
        )

        def to_symbol(piece: str) -> int:
            return ord(piece) if len(piece) == 1 else _FIRST_PIECE + vocab[piece]

        rules = MergeRules(
            (
                to_symbol(piece[:split]),
                to_symbol(piece[split:]),
                to_symbol(piece),
                ranks[piece_id],
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if all(
                len(part) == 1 or part in vocab
                for part in (piece[:split], piece[split:])
            )
        )
        costs = np.searchsorted(
            _UTF8_STEPS, np.arange(_FIRST_PIECE + len(processor)), "right"
        ).astype(np.uint8)
        costs[[to_symbol(piece) for piece in vocab]] = 1
        model = cls(rules, costs)
        if (
            any(" " in piece.lstrip(" ") for piece in vocab)
            or processor.normalize(_PROBE_TEXT)
            != f" {_PROBE_TEXT}".replace(" ", SPACE_MARK)
            or model.count(pa.array([_PROBE_TEXT]))[0]
            != len(processor.encode(_PROBE_TEXT))
        ):
            raise ValueError(
                "Only BPE models with byte fallback, no normalisation and one-word pieces are supported."
            )
        return model

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, text_offsets = text_bytes(
            wrap_texts(pc.replace_substring(texts, SPACE_MARK, " "), " ", "")
        )
        # Pieces contain only leading spaces, so no merge crosses the start of a run of spaces.
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
        counts = self._count_pre_tokens(pre_tokens.dictionary.cast(pa.string()))
        totals = row_sums(
            counts[pre_tokens.indices.to_numpy()],
            np.searchsorted(boundaries, text_offsets),
        )
        return np.where(np.diff(text_offsets) > 1, totals, 0)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points = np.frombuffer(
            text_bytes(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        merged_symbols, offsets = self.rules.apply(
            code_points, lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        )
        return row_sums(self.costs[merged_symbols], offsets, np.int64)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens in each `text` as the sentencepiece library does, excluding BOS and EOS tokens.

    Returns `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) for every input
    row, including duplicates and null ids. Null text is treated as empty and has no tokens. Texts are never
    truncated, and strings such as `<s>` are treated as plain text. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        PieceModel.parse(FileSystem(spark, model_path).read_bytes(model_path))
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        n_bytes = pc.binary_length(batch["text"]).fill_null(0)
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": n_bytes,
            "n_tokens": broadcast_model.value.count(batch["text"]),
        }

    counts = map_slices(
        repartition_if_small(select_texts(docs)),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        BATCH_BYTES,
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
