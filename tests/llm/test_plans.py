"""Test that the exact corpus plans match their reference SQL and that the CLI writes plan results."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from skyledger.llm import cli, plans, statements
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    load_sample_rows,
    write_tables,
)
from tests.support import data_dir, collect_tuples


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "a b c",
        random_text("tie", 24),
        random_text("tie", 21),
        "go " * 11,
    ]
    docs = [
        *load_sample_rows("documents"),
        *({"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)),
    ]
    benchmark_items = [
        *load_sample_rows("benchmark"),
        (-1, "they'll"),
        (-2, None),
        (-3, "go " * 12),
        (None, "a b"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs, benchmark=benchmark_items
    )


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        pytest.param(
            plans.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL, id="overlap"
        ),
        pytest.param(
            plans.near_duplicate_documents,
            statements.NEAR_DUPLICATE_DOCUMENTS_SQL,
            id="near_duplicates",
        ),
    ],
)
def test_plan_matches_reference_sql(spark, tables, plan, statement):
    with duckdb.connect() as conn:
        for path in Path(tables).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = pa.table(conn.sql(statement))
    result = plan(spark, tables).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_tuples(result) == collect_tuples(expected)


def test_cli_writes_result_and_fails_if_output_exists(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "counts")
    cli.main(
        [
            "piece_token_counts",
            input_dir,
            output_dir,
            "--tokenizer-dir",
            os.environ["TOKENIZER_DIR"],
        ],
        spark,
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["license_matches", input_dir, output_dir], spark)
    assert collect_tuples(spark.read.parquet(output_dir)) == collect_tuples(
        plans.piece_token_counts(spark, input_dir)
    )
