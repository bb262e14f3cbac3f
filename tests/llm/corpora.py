"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, data_dir, make_df, collect_dicts

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "score block shard words position n_tokens n_words label key kind start end spans kept count text_key tail"
# Edge cases: blank text, control characters, multiple scripts, special tokens and long runs of repeated characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "it's  They'LL   we've\n\n\tdone \n",
    "nul\x00byte \x1c\x1f \x85 \xa0 　 end​",
    "ÉCOLE école İstanbul ΣΟΦΟΣ Straße K",
    "漢字かな交じり文 한국어 العربية ١٢٣ ²½ 👩‍👩‍👧 é \U00013000�",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁marked ▁▁ ▁",
    "1234567890 3.14 !!!??? $$$",
    " " * 3000 + "x" + "\n" * 40,
    "a" * 2500 + " " + "ab" * 900 + " " + "=" * 1300,
]


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate `n_words` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with the operators' column names."""
    return (
        make_df(spark, schema, rows)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS.split()})
        .repartition(3)
    )


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Numbered texts, followed by the odd texts, a repeated row and a row without an id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a row without an id")]


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write input tables as Parquet and return their folder."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def load_sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale_factor)}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect a DataFrame into a dict of rows keyed by id."""
    return {row[id_column]: row for row in collect_dicts(df)}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan starts Python workers on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
