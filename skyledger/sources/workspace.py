"""Working directories on storage shared by all executors."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from functools import cache
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, under the session's `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        root = _get_local_temp_dir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a working directory and read it back.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic
    values, and gives the optimizer accurate size statistics.
    """
    work_dir = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(work_dir)
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext, so it need not be installed on them."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = f"{new_work_dir(spark, package_dir.name)}.zip"
    FileSystem(spark, zip_path).create_bytes(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
