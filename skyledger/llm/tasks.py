"""Helpers for running vectorised code inside Spark tasks on Arrow batches of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import lengths_to_offsets, run_offsets
from skyledger.llm.tables import shuffle_partitions
from skyledger.sources.workspace import ship_package

# Slices of this size keep numpy's temporary arrays in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096
# Spark's default 64 MB batch is held in memory several times over, off-heap in the JVM and in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

Item = TypeVar("Item")
Columns = dict[str, object]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns. Missing columns are filled with nulls."""
    arrow_schema = _prepare_session(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to all rows, one batch slice at a time."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group as a single batch. The caller must limit the group size."""

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[start:end]
                for start, end in pairwise(run_offsets(batch[key].to_numpy()))
            )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(
            split_by_key(batches), lambda batch: batch[key][0].as_py()
        ):
            yield func(pa.concat_batches(list(group)))

    # Groups cost far more to process than their size suggests, so AQE must not coalesce them into a few tasks.
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), key)
    return map_partitions(
        repartitioned.sortWithinPartitions(key), process_partition, schema
    )


def map_packed_groups(
    df: DataFrame,
    sort_cols: list[str],
    func: Callable[[int, Iterator[dict]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Partition rows of packed values by the first of `sort_cols`, and stream each group through a function.

    The function receives the group key and the group's rows as dicts, sorted by the remaining `sort_cols`.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for key, group in groupby(rows, itemgetter(sort_cols[0])):
            yield from func(key, group)

    n_partitions = shuffle_partitions(df.sparkSession)
    repartitioned = df.repartitionById(
        n_partitions, pmod(sort_cols[0], lit(n_partitions)).cast("int")
    )
    return map_partitions(
        repartitioned.sortWithinPartitions(*sort_cols), process_partition, schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes` of string or binary data; a larger row gets its own slice."""
    for batch in batches:
        row_bytes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        offsets, start = lengths_to_offsets(row_bytes), 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            length = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, length)
            start += length


def batch_by_size(
    items: Iterable[Item], size_func: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches that reach `target_size`. The last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_func(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = []
    for field in schema:
        values = (
            columns[field.name]
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        arrays.append(
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship the package, set the Arrow batch size unless already configured, and return the Arrow schema."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))
