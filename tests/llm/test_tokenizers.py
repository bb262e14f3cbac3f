"""Test byte-level BPE against tiktoken and token counts against SentencePiece."""

import base64
import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from skyledger.llm import plans
from skyledger.llm.byte_bpe import SPLIT_PATTERN, ByteVocabulary, decode, encode
from skyledger.llm.token_counts import PieceModel, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import data_dir, make_df, collect_tuples

BYTE_RANKS_PATH = Path(os.environ["TOKENIZER_DIR"], plans.BYTE_RANKS_FILE)
PIECE_MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL_FILE)


def random_edge_case_texts(count: int) -> list[str]:
    """Generate random strings from characters in the edge-case texts."""
    rng = random.Random(4)
    characters = "".join(text[:60] for text in EDGE_CASE_TEXTS if text)
    return ["".join(rng.choices(characters, k=rng.randrange(80))) for _ in range(count)]


@pytest.fixture(scope="module")
def library_ids():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, BYTE_RANKS_PATH.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteVocabulary.read(spark, str(BYTE_RANKS_PATH))


@pytest.mark.parametrize("block_bytes", [1, 1 << 30])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, library_ids, block_bytes
):
    rows = with_edge_case_rows(
        [
            random_text(1, 100_000),
            random_text(2, 900).replace(" ", ""),
            random_text(1, 90_000),
            *random_edge_case_texts(500),
        ]
    )
    result_df = decode(
        encode(make_documents_df(spark, rows), vocabulary, block_bytes=block_bytes),
        vocabulary,
    )
    expected = [
        (
            doc_id,
            len(token_ids := library_ids(text)) // 4,
            token_ids,
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert Counter(collect_tuples(result_df)) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, vocabulary, rows):
    docs_df = make_documents_df(spark, rows)
    assert collect_tuples(decode(encode(docs_df, vocabulary), vocabulary)) == [
        (doc_id, 0, b"", b"") for doc_id, _ in rows
    ]
    assert collect_tuples(count_tokens(docs_df, str(PIECE_MODEL_PATH))) == [
        (doc_id, 0, 0, False) for doc_id, _ in rows
    ]


def test_unknown_and_truncated_token_ids_decode_to_null(spark, vocabulary, library_ids):
    rows = [
        (1, library_ids("ok")),
        (2, None),
        (3, library_ids("ok") + b"\xff" * 4),
        (4, b"\x01\x00"),
    ]
    decoded_df = decode(
        make_df(spark, "doc_id long, token_ids binary", rows), vocabulary
    )
    assert collect_tuples(decoded_df, "doc_id", "decoded") == [
        (1, b"ok"),
        (2, b""),
        (3, None),
        (4, None),
    ]


def test_sample_document_round_trip_digests_match_reference(spark, library_ids):
    expected = [
        (
            row["doc_id"],
            len(token_ids) // 4,
            sha256(token_ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in load_sample_rows("documents")
        for token_ids in [library_ids(row["text"])]
    ]
    assert (
        collect_tuples(plans.byte_bpe_round_trip(spark, data_dir("sf0.01"))) == expected
    )


def test_token_counts_match_sentencepiece(spark):
    tokenizer = SentencePieceProcessor(model_file=str(PIECE_MODEL_PATH))
    rows = with_edge_case_rows(
        [
            random_text(1, 100_000),
            random_text(2, 900).replace(" ", ""),
            *(" " * n + "a" for n in range(40)),
        ]
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n := len(tokenizer.encode(text or "")),
            n > 3,
        )
        for doc_id, text in rows
    ]
    assert Counter(
        collect_tuples(
            count_tokens(make_documents_df(spark, rows), str(PIECE_MODEL_PATH), limit=3)
        )
    ) == Counter(expected)
    texts = random_edge_case_texts(5000)
    model = PieceModel.parse(PIECE_MODEL_PATH.read_bytes())
    assert model.count(pa.array(texts)).tolist() == list(
        map(len, tokenizer.encode(texts))
    )


def test_sample_document_token_counts_match_sentencepiece(spark):
    tokenizer = SentencePieceProcessor(model_file=str(PIECE_MODEL_PATH))
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := len(tokenizer.encode(row["text"])),
            n > 4096,
        )
        for row in load_sample_rows("documents")
    ]
    assert (
        collect_tuples(plans.piece_token_counts(spark, data_dir("sf0.01"))) == expected
    )
