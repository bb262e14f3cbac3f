"""Copy, write and checksum whole files inside Spark tasks.

Spark's writers generate their own file names and add line endings, so files whose name and bytes must be
preserved are streamed through Arrow file systems instead. Files are never fully loaded into memory.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from skyledger.sources.workspace import ship_package

_BUFFER_BYTES = 1 << 20


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop path to an Arrow file system and a path within it. Local files are memory-mapped."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(/.*)", path
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(use_mmap=True), uri_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + uri_path


def create_file_atomically(path: str, chunks: Iterable[bytes]) -> None:
    """Create a file atomically. An existing file is left unchanged, so task retries are idempotent."""
    filesystem, target = open_filesystem(path)
    if filesystem.get_file_info(target).type == fs.FileType.NotFound:
        folder = target.rpartition("/")[0]
        temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        filesystem.move(temp_path, target)


def copy_files(files: DataFrame) -> None:
    """Copy each `path` to its `target`, byte for byte."""

    def copy_partition(rows: Iterator[dict]) -> None:
        for row in rows:
            create_file_atomically(row["target"], _read_chunks(row["path"]))

    _foreach_arrow_partition(
        _repartition_by_file(files.select("path", "target"), "target"), copy_partition
    )


def write_lines(lines: DataFrame) -> None:
    """Write newline-terminated `line_text` values to each `target` file in `line_no` order, skipping nulls."""

    def write_partition(rows: Iterator[dict]) -> None:
        for target, file_rows in groupby(rows, itemgetter("target")):
            create_file_atomically(
                target, (row["line"] for row in file_rows if row["line"])
            )

    sorted_df = _repartition_by_file(lines, "target").sortWithinPartitions(
        "target", "line_no"
    )
    _foreach_arrow_partition(
        sorted_df.selectExpr("target", r"binary(line_text || '\n') AS line"),
        write_partition,
    )


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return the `file_name`, `byte_count` and `content_md5` of each `path`."""

    def checksum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            size = 0
            digest = hashlib.md5(usedforsecurity=False)
            for chunk in _read_chunks(row["path"]):
                size += len(chunk)
                digest.update(chunk)
            record = {
                "file_name": row["file_name"],
                "byte_count": size,
                "content_md5": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([record])

    ship_package(files.sparkSession)
    return _repartition_by_file(files, "path").mapInArrow(
        checksum_partition, "file_name string, byte_count bigint, content_md5 string"
    )


def _repartition_by_file(df: DataFrame, path_col: str) -> DataFrame:
    """Repartition by file with a fixed partition count, since row size understates the cost of processing a file."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), path_col
    )


def _foreach_arrow_partition(
    df: DataFrame, action: Callable[[Iterator[dict]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(_iter_rows(batches))
        return iter(())

    ship_package(df.sparkSession)
    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _read_chunks(path: str) -> Iterator[bytes]:
    filesystem, source = open_filesystem(path)
    with filesystem.open_input_stream(source, compression=None) as file:
        while chunk := file.read(_BUFFER_BYTES):
            yield chunk
