"""Pipeline stages that apply the corpus operators to filter and transform documents.

Each stage takes the session, the current documents and the directory of the other input tables. All but the last
preserve the input columns. Texts are never truncated, and empty input returns empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.llm import byte_bpe
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.minhash import find_near_duplicates
from skyledger.llm.plans import (
    BYTE_RANKS_FILE,
    TOXICITY_THRESHOLD,
    read_table,
    find_secrets_by_source,
    tokenizer_file,
)
from skyledger.llm.secrets import redact
from skyledger.llm.tables import ScratchSpace, broadcast_if_small
from skyledger.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on `labels`.

    Null and empty texts are scored like any text with no informative words. Each row is scored independently.
    """
    return ToxicityModel.fit(docs, read_table(spark, data_dir, "labels")).keep_below(
        docs, TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the minimum id of each near-duplicate group, at a similarity threshold of 0.8 over five-word shingles.

    Rows with null or blank text or a null id are never near-duplicates and are kept. Rows with the same id and
    text are deduplicated.
    """
    id_counts = (
        find_near_duplicates(docs, threshold=0.8)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    is_repeated = col("count") > 1
    unique_docs = _join_on_doc_id(
        docs,
        _materialize_ids(id_counts.filter(~col("kept") | is_repeated)),
        "left_anti",
    )
    repeated_docs = _join_on_doc_id(
        docs, _materialize_ids(id_counts.filter(col("kept") & is_repeated)), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a `benchmark` item, or the entire item.

    Null and empty texts are kept. Rows that share an id, including a null id, are all dropped if any is contaminated.
    """
    overlap = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _join_on_doc_id(
        docs, _materialize_ids(overlap.filter("contaminated")), "left_anti"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask reported credentials and update `n_chars` for the redacted texts. No rows are dropped."""
    return redact(docs, find_secrets_by_source(docs), length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and the decoded `text` for every row. Null text is treated as empty."""
    vocabulary = byte_bpe.ByteVocabulary.read(spark, tokenizer_file(BYTE_RANKS_FILE))
    decoded = byte_bpe.round_trip(docs, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", "token_ids", col("decoded").cast("string").alias("text")
    )


def _materialize_ids(df: DataFrame) -> DataFrame:
    """Materialize the distinct document ids so that a small set can be broadcast, avoiding a shuffle of the texts."""
    ids = df.select(col("doc_id").alias("listed_id")).distinct()
    return broadcast_if_small(ScratchSpace(df.sparkSession, "decisions").write(ids))


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["listed_id"]), how)
