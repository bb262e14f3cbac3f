"""SparkSession configuration and session-level helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# None of these settings affects results, so jobs can also run in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Preserve write parallelism for small batches that touch many partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let AQE choose the partition count of cached batches based on their size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default, INT96, has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# For many small jobs on one machine, where setup overhead outweighs processing time.
SMALL_DATA_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
# Broadcast threshold for join inputs whose size has been measured.
MAX_BROADCAST_BYTES = 32 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def build_session(
    app_name: str = "skyledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master comes from spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently so that straggler tasks do not leave cores idle.

    Waits for all jobs to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use input splits small enough to sort in memory, unless a split size is already configured.

    Rows take roughly ten times their Parquet size during a sort, so Spark's default split size would spill.
    """
    configured_size = spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, configured_size or "16m")
    try:
        yield
    finally:
        if not configured_size:
            spark.conf.unset(_MAX_PARTITION_BYTES_KEY)


def create_literal_df(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a DataFrame of string literals, embedded in the plan so that reading it starts no Python worker."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)
