"""DataFrame helpers shared by the corpus operators: column selection, intermediate tables and sampling."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit, xxhash64

from skyledger.operators.reshape import MAX_FAN_OUT
from skyledger.sources.filesystem import FileSystem
from skyledger.sources.workspace import new_work_dir

BROADCAST_BYTES = 32 << 20
# Estimated size of a row with a few numeric columns in a join's hash table.
KEY_ROW_BYTES = 48
_SAMPLING_BUCKETS = 256
_SMALL_TABLE_BYTES = 128 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as long, `text` as string, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_cols,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition by `doc_id` only if the table is small and has few files, which Spark may be unable to split."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = (FileSystem(spark, path).size(path) for path in map(unquote, files))
    if 0 < len(files) < parallelism and sum(file_sizes) <= _SMALL_TABLE_BYTES:
        return df.repartition(min(parallelism, MAX_FAN_OUT * len(files)), "doc_id")
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int = KEY_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialised table if its measured size allows; larger tables use a shuffle join."""
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def sample_per_label(df: DataFrame, max_per_label: int) -> DataFrame:
    """Sample close to, but at most, `max_per_label` rows per `label` from a table of distinct (`label`, `key`).

    Adds `population`, the label's total row count. Rows are hashed into small buckets, and each label keeps as many
    buckets as fit. A single task therefore handles only a few hundred bucket counts per label, regardless of skew.
    """
    label_counts = df.groupBy("label").agg(count("*").alias("population"))
    expected_rank = (xxhash64("key") / 2.0**64 + 0.5) * col("population")
    bucketed = df.join(label_counts, "label").withColumn(
        "lot", floor(expected_rank * _SAMPLING_BUCKETS / (2 * max_per_label + 32))
    )
    bucketed = bucketed.filter(col("lot") < _SAMPLING_BUCKETS)
    running_count = F.sum(count("*")).over(Window.partitionBy("label").orderBy("lot"))
    selected_buckets = (
        bucketed.groupBy("label", "lot")
        .agg(running_count.alias("so_far"))
        .filter(col("so_far") <= max_per_label)
    )
    return bucketed.join(selected_buckets, ["label", "lot"], "left_semi").drop("lot")


class ScratchSpace:
    """Storage for one run's intermediate tables, in a directory shared by all executors.

    Materialised tables survive executor loss. Tables that a returned DataFrame still reads are left in place.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.root = new_work_dir(spark, label)
        self._spark = spark
        self._files = FileSystem(spark, self.root)
        self._folders: dict[DataFrame, str] = {}

    def write(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a DataFrame to Parquet, clean up its upstream shuffle files, and read it back."""
        folder = self._files.new_folder(f"{self.root}/rows-")
        with _temporary_conf(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.partitionBy(*partition_by).parquet(folder)
        table = self._spark.read.schema(df.schema).parquet(folder)
        self._folders[table] = folder
        return table

    def split(self, df: DataFrame, condition: Column) -> list[DataFrame]:
        """Split rows on `condition` in a single write, and return the matching and non-matching tables."""
        partitioned = self.write(df.withColumn("side", condition.cast("int")), "side")
        folder = self._folders.pop(partitioned)
        partition_folders = {
            partitioned.filter(col("side") == side).drop(
                "side"
            ): f"{folder}/side={side}"
            for side in (1, 0)
        }
        self._folders |= partition_folders
        return list(partition_folders)

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given tables from this scratch space."""
        for table in tables:
            self._files.remove_own(self._folders.pop(table))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
