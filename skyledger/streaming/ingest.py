"""Streaming ingestion from the topic into the store and its downstream sinks."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import utc_date_sql
from skyledger.operators.reshape import repartition_small_scan
from skyledger.operators.upsert import insert_new, compact_small_files
from skyledger.session import cached, run_concurrently, create_empty_df
from skyledger.sources.table import Table
from skyledger.sources.topics import MESSAGE_SCHEMA, Topic
from skyledger.streaming.consumer import Consumer
from skyledger.streaming.followers import DownstreamSink
from skyledger.streaming.messages import (
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
    extract_dead_letters,
    decode,
    extract_readings,
)
from skyledger.streaming.runner import StreamRun
from skyledger.streaming.store import KEY_COLUMNS, BatchHours, ReadingStore

log = logging.getLogger(__name__)


def dead_letter_table(spark: SparkSession, path: str) -> Table:
    """Return the dead-letter table for invalid messages, partitioned by arrival date."""
    return Table(
        spark, path, utc_date_sql("appended_at"), POSITION_COLUMNS, "appended_date"
    )


@dataclass(frozen=True)
class MessageIngestor:
    """Routes valid messages to `store` and invalid ones to `dead_letters`, with exactly-once semantics.

    Both targets are optional. `fields` lists the payload fields to decode and store; a store that
    only feeds the sinks in `followers` needs just the fields they use. `between_batches` runs after
    each batch on the stream's own thread, so it can safely modify the same tables.
    """

    store: ReadingStore | None = None
    dead_letters: Table | None = None
    followers: Sequence[DownstreamSink] = ()
    fields: Collection[str] = tuple(PAYLOAD_FIELDS)
    between_batches: Callable[[], object] | None = None

    def start(
        self, topic: Topic, config: StreamRun, starting_offsets: str = "earliest"
    ) -> StreamingQuery:
        """Start the stream from the 'earliest' or 'latest' offsets, or resume from the configured checkpoint."""
        consumer = Consumer(topic, config.checkpoint)

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            consumer.commit(self.handle(messages, batch_id))
            if self.between_batches:
                self.between_batches()

        return config.start(consumer.stream(starting_offsets), process_batch)

    def drain(
        self, topic: Topic, checkpoint: str, starting_offsets: str = "earliest"
    ) -> None:
        """Process all available messages and stop. All tables are created even if there is no input."""
        query = self.start(
            topic, StreamRun(checkpoint, interval=None), starting_offsets
        )
        query.awaitTermination()
        if not any(progress.numInputRows for progress in query.recentProgress):
            self.handle(create_empty_df(topic.spark, MESSAGE_SCHEMA), batch_id=-1)

    def handle(self, messages: DataFrame, batch_id: int) -> dict[int, int]:
        """Process one micro-batch, parsing each message once, and return each partition's last offset.

        This is idempotent: replaying a batch has no effect.
        """
        decoded_df = decode(
            repartition_small_scan(messages, *POSITION_COLUMNS), self.fields
        )
        with cached(
            decoded_df.withColumn("msg_value", expr("nvl2(reason, msg_value, NULL)"))
        ) as batch_df:
            hour = expr("IF(reason IS NULL, floor(epoch_seconds / 3600), NULL) AS hour")
            agg_exprs = count("*").alias("size"), F.max("kafka_offset").alias("last")
            stats = sorted(
                batch_df.groupBy(hour, "kafka_partition").agg(*agg_exprs).collect(),
                key=lambda row: row.last,
            )
            hours = BatchHours({row.hour for row in stats} - {None})
            invalid_count = sum(row.size for row in stats if row.hour is None)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._store(batch_df, hours),
                lambda: self._set_aside(batch_df, invalid_count),
            )
        if stats:
            log.info(
                "Batch %d: %d messages, %d of them invalid.",
                batch_id,
                sum(row.size for row in stats),
                invalid_count,
            )
        return {row.kafka_partition: row.last for row in stats}

    def _store(self, batch_df: DataFrame, hours: BatchHours) -> None:
        if self.store is None:
            return
        self.store.add(extract_readings(batch_df), hours)
        retained_hours = self.store.retained(hours)
        for sink in self.followers:
            keys = (
                extract_readings(batch_df)
                .select(*KEY_COLUMNS)
                .filter(retained_hours.cover("event_time"))
            )
            sink.follow(keys, self.store.read_hours(retained_hours), retained_hours)

    def _set_aside(self, batch_df: DataFrame, invalid_count: int) -> None:
        if self.dead_letters is None:
            return
        invalid_df = extract_dead_letters(batch_df)
        if invalid_count:
            insert_new(self.dead_letters, invalid_df, POSITION_COLUMNS)
            compact_small_files(self.dead_letters)
        else:
            self.dead_letters.declare(invalid_df.schema)
