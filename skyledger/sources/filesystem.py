"""Lightweight file operations on any file system supported by Spark's Hadoop client."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, regexp_replace

from skyledger.session import create_empty_df


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each top-level file in a folder, including empty files.

    As elsewhere in Spark, names starting with '_' or '.' are hidden. Spark's file index lists the
    folder once, and the names stay in the JVM.
    """
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        return create_empty_df(spark, "path string")
    input_files = spark.read.text(folder, recursiveFileLookup=True)._jdf.inputFiles()
    file_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        input_files
    )
    uris = spark._jsparkSession.createDataset(file_seq, _string_encoder(spark))
    paths = DataFrame(uris.toDF(), spark).selectExpr(
        "url_decode(replace(value, '+', '%2B')) AS path"
    )
    return paths.filter(
        regexp_extract("path", r"(?s)\A(?:\w+:)?(?://[^/]*)?(.*)/", 1)
        == filesystem.location(folder)
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Read each `path` as text, split on line feeds. Paths are collected because Spark needs a list to plan a scan."""
    spark = files.sparkSession
    escaped_path = regexp_replace("path", r"([\\*?\[\]{}])", r"\\$1")
    paths = getattr(files.select(escaped_path)._jdf, "as")(
        _string_encoder(spark)
    ).collect()
    return DataFrame(
        spark._jsparkSession.read().option("lineSep", "\n").text(paths), spark
    )


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError` if the path does not exist, using `description` in the error message."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"The {description} does not exist: {path}")


class FileSystem:
    """A wrapper for the Hadoop file system that contains `root`. All methods take full paths."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._client.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing regular file."""
        return self._client.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._client.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(folder)]

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every machine."""
        return self._client.makeQualified(self._path(path)).toString()

    def location(self, path: str) -> str:
        """Return the absolute path without its scheme, authority or trailing slash."""
        return (
            self._client.makeQualified(self._path(path)).toUri().getPath().rstrip("/")
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file as a string."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 file with the same guarantees as `create_bytes`."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._client.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._client.rename(temp_path, self._path(path)):
            self._client.delete(temp_path, False)
            raise FileExistsError(path)
        self._made.add(path)

    def new_folder(self, prefix: str) -> str:
        """Return a unique folder path starting with `prefix` for the caller to write to."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def remove_own(self, path: str) -> None:
        """Recursively delete a path if this instance created it or one of its ancestors. Other paths are ignored."""
        segments = path.split("/")
        if any(
            "/".join(segments[: depth + 1]) in self._made
            for depth in range(len(segments))
        ):
            self._client.delete(self._path(path), True)

    def _entries(self, folder: str) -> list:
        if not self.exists(folder):
            return []
        entries = self._client.listStatus(self._path(folder))
        return [entries[index] for index in range(len(entries))]


def _string_encoder(spark: SparkSession) -> object:
    return spark._jvm.org.apache.spark.sql.Encoders.STRING()
