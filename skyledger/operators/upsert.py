"""Key-based table updates that provide the MERGE semantics plain Parquet lacks.

All operations assume that a batch has one row per key and that the key determines the partition,
so only the batch's partitions are scanned. Each operation is idempotent and uses a single commit.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    size,
    struct,
)

from skyledger.operators.reshape import union_all
from skyledger.session import MAX_BROADCAST_BYTES, cached
from skyledger.sources.table import Marks, Table

log = logging.getLogger(__name__)

# Small files from streaming writes are compacted after this many commits.
COMMITS_PER_COMPACTION = 64

# Matched row positions are grouped by file block, costing two bytes per row plus one file name per block.
_BLOCK_ROWS = 4096
_BLOCK_BYTES = 256
_BLOCK = f"file_row DIV {_BLOCK_ROWS}"
_ROW_IN_BLOCK = f"smallint(file_row % {_BLOCK_ROWS})"


def upsert(
    table: Table, batch: DataFrame, keys: Sequence[str], *, marks: Marks | None = None
) -> None:
    """Insert batch rows with new keys and replace existing rows with matching keys.

    Matching scans only the key columns, and only files containing a matched row are rewritten; a
    batch of new keys is a plain append. Matched rows are removed by position, which avoids
    shuffling the remaining rows of those files by key.
    """
    if not table.chunks():
        table.append(batch, marks)
        return
    with cached(batch):
        partition_sizes = table.partition_sizes(batch)
        if not partition_sizes and not marks:
            return
        matched_df = table.read_numbered(table.chunks(partition_sizes)).join(
            batch.select(*keys), list(keys), "left_semi"
        )
        by_block = matched_df.groupBy(
            col("file").alias("hit_file"), expr(_BLOCK).alias("hit_block")
        )
        with cached(
            by_block.agg(collect_list(expr(_ROW_IN_BLOCK)).alias("hit_rows"))
        ) as positions_df:
            file_stats = (
                positions_df.groupBy("hit_file")
                .agg(count("*"), F.sum(size("hit_rows")))
                .collect()
            )
            files = [file for file, _, _ in file_stats]
            num_updated = sum(num_rows for _, _, num_rows in file_stats)
            estimated_bytes = (
                _BLOCK_BYTES * sum(num_blocks for _, num_blocks, _ in file_stats)
                + 2 * num_updated
            )
            retained_dfs = (
                [_read_unmatched_rows(table, files, positions_df, estimated_bytes)]
                if files
                else []
            )
            table.replace(files, union_all([batch, *retained_dfs]), marks)
    log.info(
        "%s: %d rows inserted, %d updated.",
        table.path,
        sum(partition_sizes.values()) - num_updated,
        num_updated,
    )


def rewrite_files(
    table: Table,
    files: Collection[str],
    delete_keys: DataFrame,
    new_df: DataFrame,
    marks: Marks | None = None,
) -> None:
    """Rewrite `files` without the rows matching `delete_keys`, and add the rows of `new_df`."""
    retained_dfs = (
        [
            table.read_chunks(files)
            .drop("file")
            .join(delete_keys, delete_keys.columns, "left_anti")
        ]
        if files
        else []
    )
    table.replace(files, union_all([new_df, *retained_dfs]), marks)


def sync_partitions(
    table: Table, partitions: Collection[str], keys: DataFrame, source_df: DataFrame
) -> None:
    """Insert, update and delete rows for `keys` in `partitions` to match `source_df`, skipping unchanged rows."""
    if not table.chunks(partitions):
        table.append(source_df)
        return
    row_struct = struct(*source_df.columns)
    target_df = table.read_chunks(table.chunks(partitions)).join(
        keys, keys.columns, "left_semi"
    )
    joined_df = source_df.select(*keys.columns, row_struct.alias("wanted")).join(
        target_df.select(*keys.columns, row_struct.alias("held"), "file"),
        keys.columns,
        "full",
    )
    with cached(joined_df.filter("NOT wanted <=> held")) as changes_df:
        if files := {
            row.file for row in changes_df.select("file").distinct().collect()
        }:
            upserts_df = changes_df.filter("wanted IS NOT NULL").select("wanted.*")
            rewrite_files(
                table, files - {None}, changes_df.select(*keys.columns), upserts_df
            )


def insert_new(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Insert batch rows whose keys are not in the table; existing rows are never modified."""
    if table.chunks():
        batch = batch.join(
            table.read(table.partition_sizes(batch)), list(keys), "left_anti"
        )
    table.append(batch)


def replace_where(
    table: Table,
    partitions: Collection[str],
    predicate: Column,
    new_df: DataFrame,
    marks: Marks | None = None,
) -> None:
    """Replace the rows matching `predicate` in `partitions` with `new_df`; no other partition is read."""
    chunks = table.chunks(partitions)
    retained_dfs = (
        [table.read(partitions).filter(~predicate.eqNullSafe(True))] if chunks else []
    )
    table.replace(chunks, union_all([new_df, *retained_dfs]), marks)


def compact_small_files(
    table: Table, commit_interval: int = COMMITS_PER_COMPACTION
) -> None:
    """After `commit_interval` commits, compact the files they added into one chunk per partition.

    Skips the table's first write, which may be a bulk load, and the output of earlier compactions.
    """
    last_compacted_version = table.marks.get("merged_through", table.first_write)
    if table.version - last_compacted_version >= commit_interval:
        chunks = table.chunks(after_version=last_compacted_version)
        table.replace(
            chunks,
            table.read_chunks(chunks).drop("file"),
            marks={"merged_through": table.version + 1},
        )


def _read_unmatched_rows(
    table: Table, files: Collection[str], positions_df: DataFrame, estimated_bytes: int
) -> DataFrame:
    join_condition = expr(
        f"file = hit_file AND {_BLOCK} = hit_block AND array_contains(hit_rows, {_ROW_IN_BLOCK})"
    )
    positions_df = (
        broadcast(positions_df)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else positions_df
    )
    return (
        table.read_numbered(files)
        .join(positions_df, join_condition, "left_anti")
        .drop("file", "file_row")
    )
