"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.plans.inputs import SCHEMAS
from skyledger.sources.filesystem import FileSystem

# Engines may break ties differently when rounding to six decimal places.
TOLERANCE = 1.5e-6


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(text: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    """Write text files to a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a Spark DDL schema. Missing dict keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping] = ()
) -> DataFrame:
    """Build a DataFrame from literal rows. `schema` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts. TimestampType values are timezone-aware."""
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only `columns`."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (
        tuple(row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    )
    return sorted(values, key=_sort_key)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def dying_at_commit_of(table_name: str) -> Iterator[None]:
    """Make the enclosed job fail after it writes a table's files but before it commits them."""
    original_create_text = FileSystem.create_text

    def fail_on_commit(fs: FileSystem, path: str, text: str) -> None:
        if f"/{table_name}/versions/" in path:
            raise SimulatedCrash(table_name)
        original_create_text(fs, path, text)

    with patch.object(FileSystem, "create_text", fail_on_commit), pytest.raises(
        Exception, match=table_name
    ):
        yield


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row}, expected {expected_row}"


def assert_clustering_converged(
    rows: Sequence[Mapping], feature_cols: Sequence[str], label_col: str, groups: int
) -> None:
    """Assert that there are `groups` clusters and each standardised point is assigned to its nearest centroid with the correct `distance`."""
    points = np.array([[row[name] for name in feature_cols] for row in rows])
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )
    labels = np.array([row[label_col] for row in rows])
    assert set(labels) == set(range(1, groups + 1))
    centroids = np.array(
        [
            points[labels == cluster_id].mean(axis=0)
            for cluster_id in range(1, groups + 1)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert np.allclose(
        assigned_distances, [row["distance"] for row in rows], rtol=0, atol=1e-7
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-7).all()


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `input_dir`."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if (path := Path(input_dir, f"{name}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(name)
        return pa.table(conn.sql(query))


def assert_matches_sql(result_df: DataFrame, input_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(input_dir, query)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names}, expected {expected.column_names}"
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[int, bool]]:
    return [
        (dtype.id, bool(getattr(dtype, "tz", None))) for dtype in table.schema.types
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=TOLERANCE)
    return left == right


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    )
