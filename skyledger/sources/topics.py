"""Message topics backed by Kafka, or by Parquet files that act as a Kafka substitute and archive."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from skyledger.sources.filesystem import FileSystem, require_path

MESSAGE_SCHEMA = "kafka_offset bigint, kafka_partition int, msg_key string, msg_value string, appended_at timestamp"


class Topic(Protocol):
    """A partitioned message log whose rows match `MESSAGE_SCHEMA`."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def stream(self) -> DataFrame:
        """Read the messages as a streaming DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Append each message to the partition given by its `kafka_partition`."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    `batch_size` limits the messages per micro-batch. `options` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    batch_size: int | None = None
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options())
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format("kafka").options(**self.write_options()).save()

    def read_options(self) -> dict[str, str]:
        """Return read options that skip expired offsets and split the backlog into two tasks per core."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "minPartitions": str(2 * self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        """Return streaming options. `starting_offsets` applies to the first run; restarts use the checkpoint."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_size)} if self.batch_size else {}
        )
        return {
            "startingOffsets": self.starting_offsets,
            **rate_limit,
            **self.read_options(),
        }

    def write_options(self) -> dict[str, str]:
        """Return write options that compress messages and require acks from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            **self.options,
        }


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or directory. Published offsets and timestamps are preserved.

    `batch_size` limits the files per micro-batch.
    """

    spark: SparkSession
    path: str
    batch_size: int | None = None

    def read(self) -> DataFrame:
        require_path(self.spark, self.path, "topic")
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        require_path(self.spark, self.path, "topic")
        return stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, self.batch_size)

    def publish(self, messages: DataFrame) -> None:
        output_df = messages.withColumn("partition", col("kafka_partition"))
        output_df.write.mode("append").partitionBy("partition").parquet(self.path)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to `MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "`offset` AS kafka_offset",
        "`partition` AS kafka_partition",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "`timestamp` AS appended_at",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records. The broker assigns new offsets and timestamps.

    Messages with the same key and second are sent by a single task in offset order, because
    consumers deduplicate them by keeping the first.
    """
    return (
        messages.repartition("msg_key", unix_seconds("appended_at"))
        .sortWithinPartitions("kafka_offset")
        .selectExpr(
            "msg_key AS key", "msg_value AS value", "kafka_partition AS `partition`"
        )
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a directory."""
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
