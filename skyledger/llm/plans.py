"""Entry points that run each corpus operator with production parameters on a directory of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from skyledger.llm import byte_bpe, language_model
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.language_id import LanguageIdentifier
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.minhash import find_near_duplicates
from skyledger.llm.nn_descent import NNDescentConfig, find_similar_vectors
from skyledger.llm.secrets import BASE_KINDS, find_secrets, secrets_by_document
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.toxicity import ToxicityModel
from skyledger.sources.workspace import new_work_dir

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables: `documents`, `labels`, `benchmark` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the local directory in TOKENIZER_DIR."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out test fold, one of `n_folds` folds assigned by hashing `doc_id`."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def find_secrets_by_source(docs: DataFrame) -> DataFrame:
    """Run `find_secrets` with `source` as the repository (`owner/name`). A source without a slash is its own owner."""
    return find_secrets(
        docs, repository=col("source"), owner=substring_index("source", "/", 1)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses matched in each document, with the span and coverage of each match."""
    licenses = array_sort(array_distinct("matches.license"))
    spans = transform(
        "matches",
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(licenses, ",").alias("licenses"),
        array_max("matches.coverage").alias("best_coverage"),
        array_join(spans, ",").alias("spans"),
        array_join(col("matches.coverage").cast("array<string>"), ",").alias(
            "coverages"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~held_out(4))).predict(docs)
    return predictions.select("doc_id", held_out(4), "lang_pred", "score", "family")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, after training on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    ).score(docs)
    nearest = get("evidence", 0)
    return scores.select(
        "doc_id",
        held_out(4),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        *(
            nearest[name].alias(f"nearest_{name}")
            for name in ("doc_id", "cosine", "toxic")
        ),
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model, scores = language_model.train(
        docs, ~held_out(7), new_work_dir(spark, "trigrams")
    )
    train_tokens = (
        lit(model.shards.unigrams.n_tokens).cast("long").alias("train_tokens")
    )
    return scores.select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a similarity threshold of 0.85 over five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group at cosine >= 0.9, with the audited recall (null if unmeasured)."""
    result = find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), NNDescentConfig(threshold=0.9)
    )
    return result.groups.withColumn("audited_recall", lit(result.recall).cast("double"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's 10-grams, and summarize the matching items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and widely copied examples.

    For base kinds the span covers the full match, so an assignment's span starts at the key name.
    """
    docs = read_table(spark, data_dir, "documents")

    def to_output_span(span: Column) -> Column:
        start = when(span["kind"].isin(*BASE_KINDS), span["match_start"]).otherwise(
            span["start"]
        )
        return struct(
            start.alias("start"),
            *(span[name].alias(name) for name in ("kind_order", "end", "kind")),
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = sort_array(transform(spans, to_output_span))
        formatted = transform(
            sorted_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return secrets_by_document(docs, find_secrets_by_source(docs)).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in BASE_KINDS),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *(count_spans("verdict", verdict) for verdict in ("live", "example")),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.ByteVocabulary.read(
        spark, tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir),
    )
