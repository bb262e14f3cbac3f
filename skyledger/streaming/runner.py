"""Startup and graceful shutdown of streaming queries."""

import signal
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

TRIGGER_INTERVAL = "30 seconds"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With `interval=None`, the query processes all available data and stops. Restarting with the same
    `checkpoint` resumes the query and replays any uncommitted batch.
    """

    checkpoint: str
    interval: str | None = TRIGGER_INTERVAL

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`, which must be idempotent."""

        def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful streams have adaptive query execution (AQE) disabled, but handlers need it to split
            # skewed partitions. Enable it only while the handler runs, after the stream has been planned.
            conf = batch_df.sparkSession.conf
            previous_value = conf.get("spark.sql.adaptive.enabled")
            conf.set("spark.sql.adaptive.enabled", "true")
            try:
                handler(batch_df, batch_id)
            finally:
                conf.set("spark.sql.adaptive.enabled", previous_value)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(handle_with_aqe)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def run_until_terminated(query: StreamingQuery) -> None:
    """Block until the query terminates. On SIGTERM, let the in-flight batch finish before stopping."""
    shutdown_requested = Event()
    signal.signal(signal.SIGTERM, lambda *_: shutdown_requested.set())
    while query.isActive and not shutdown_requested.wait(1):
        pass
    last_batch_id = _get_last_batch_id(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _get_last_batch_id(query) == last_batch_id
    ):
        query.awaitTermination(1)
    query.stop()
    query.awaitTermination()


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None
