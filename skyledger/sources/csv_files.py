"""Read CSV files from folders or archives as rows of `file_name`, `line_no` and `line_text`.

Spark's CSV reader cannot report the line number of a malformed record, so files are read as numbered
lines first and parsed afterwards.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from skyledger.operators.reshape import repartition_small_scan, union_all
from skyledger.sources.file_tasks import copy_files, write_lines
from skyledger.sources.filesystem import FileSystem, list_files, read_lines
from skyledger.sources.workspace import materialize

# File names that are invalid, or that Spark treats as hidden, are stored URL-encoded with this prefix.
_ESCAPE_PREFIX = "%%"
_UNSAFE_NAME_PATTERN = rf"\A(?:[._]|{_ESCAPE_PREFIX})|[/:\x00]"


class FileSource(Protocol):
    """A collection of text files with distinct names."""

    def names(self) -> DataFrame:
        """Return one `file_name` row per file, including empty files."""

    def lines(self, names: DataFrame) -> DataFrame:
        """Return the lines, numbered from 1, of the files whose `file_name` is in `names`."""


class Inbox(FileSource, Protocol):
    """A source of files that can be uploaded."""

    def copy_to(self, folder: str, names: DataFrame) -> None:
        """Copy the named files to `folder`, each as one plain file. Existing files are not overwritten."""


def is_csv() -> Column:
    """Return a predicate for whether `file_name` ends in '.csv' (case-sensitive)."""
    return col("file_name").endswith(".csv")


def stored_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the absolute path of each `file_name` in `folder`, escaping unsafe names."""
    name = col("file_name")
    stored_name = when(
        name.rlike(_UNSAFE_NAME_PATTERN), concat(lit(_ESCAPE_PREFIX), url_encode(name))
    ).otherwise(name)
    return concat(lit(f"{FileSystem(spark, folder).absolute(folder)}/"), stored_name)


class FolderFiles:
    """A source for the top-level files in a folder. The listing is cached on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @cached_property
    def listing(self) -> DataFrame:
        """Each file's `file_name` and `path`."""
        stored_name = substring_index("path", "/", -1)
        return list_files(self._spark, self._folder).select(
            _decode_file_name(stored_name).alias("file_name"), "path"
        )

    def note_added(self, names: DataFrame) -> None:
        """Upsert newly stored files into the cached listing."""
        new_files = names.select(
            "file_name", stored_file_path(self._spark, self._folder)
        )
        self.listing = self.listing.join(names, "file_name", "left_anti").union(
            new_files
        )

    def names(self) -> DataFrame:
        return self.listing.select("file_name")

    def lines(self, names: DataFrame) -> DataFrame:
        return _add_line_numbers(
            read_lines(self.listing.join(names, "file_name", "left_semi"))
        )

    def copy_to(self, folder: str, names: DataFrame) -> None:
        matched_files = self.listing.join(names, "file_name", "left_semi")
        copy_files(
            matched_files.withColumn("target", stored_file_path(self._spark, folder))
        )


@dataclass(frozen=True)
class ArchivedFiles:
    """Files packed into two tables to avoid the small files problem.

    `listing` has `file_id` and `file_name`; `content` has `file_id`, `line_no` and `line_text`.
    Files are deduplicated by name, keeping the lowest `file_id`.
    """

    listing: DataFrame
    content: DataFrame

    def names(self) -> DataFrame:
        return self.listing.select("file_name").distinct()

    def lines(self, names: DataFrame) -> DataFrame:
        matched_files = self.listing.join(names, "file_name", "left_semi")
        deduplicated_files = matched_files.groupBy("file_name").agg(
            F.min("file_id").alias("file_id")
        )
        lines = self.content.join(deduplicated_files, "file_id").select(
            "file_name", "line_no", "line_text"
        )
        return repartition_small_scan(lines, "file_name", "line_no", scan=self.content)

    def copy_to(self, folder: str, names: DataFrame) -> None:
        lines = union_all(
            [self.lines(names), self.names().join(names, "file_name", "left_semi")]
        )
        write_lines(
            lines.withColumn("target", stored_file_path(names.sparkSession, folder))
        )

    def with_new(self, other: "ArchivedFiles") -> "ArchivedFiles":
        """Return these files plus those in `other` with new names. Both must belong to the same archive."""
        new_files = other.listing.join(self.names(), "file_name", "left_anti")
        return ArchivedFiles(self.listing.unionByName(new_files), self.content)


def _decode_file_name(stored_name: Column) -> Column:
    encoded = when(
        stored_name.startswith(_ESCAPE_PREFIX),
        substr(stored_name, lit(len(_ESCAPE_PREFIX) + 1)),
    )
    return coalesce(try_url_decode(encoded), stored_name)


def _add_line_numbers(text: DataFrame) -> DataFrame:
    """Add per-file line numbers to text that Spark reads in blocks. Line endings and any BOM are excluded.

    A line's number is its position in its block plus the line count of preceding blocks, so no task has to
    read a whole file. Block boundaries depend on cluster size, so the scan is materialized first.
    """
    stored_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    without_last_byte = expr("string(left(binary(value), octet_length(value) - 1))")
    scanned_df = materialize(
        text.select(
            _decode_file_name(stored_name).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row_id"),
            when(col("value").endswith("\r"), without_last_byte)
            .otherwise(col("value"))
            .alias("line_text"),
        )
    )
    block_keys = ["file_name", "block"]
    block_sizes = scanned_df.groupBy(*block_keys).agg(
        count("*").alias("size"), F.min("row_id").alias("first_id")
    )
    preceding_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    offsets = block_sizes.select(
        *block_keys, (preceding_lines + 1 - col("first_id")).alias("shift")
    )
    return scanned_df.join(offsets, block_keys).selectExpr(
        "file_name", "int(row_id + shift) AS line_no", "line_text"
    )
