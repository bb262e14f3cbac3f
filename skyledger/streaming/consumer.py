"""Offset tracking for a stream: starting offsets, committed offsets and consumer lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from skyledger.sources.table import Table
from skyledger.sources.topics import Topic

STARTING_OFFSETS = ("earliest", "latest")


class Consumer:
    """Tracks a stream's offsets in its `checkpoint` directory, for any `Topic` implementation."""

    def __init__(self, topic: Topic, checkpoint: str):
        self._topic = topic
        self._log = Table(topic.spark, f"{checkpoint}/consumer")

    def stream(self, starting_offsets: str = "earliest") -> DataFrame:
        """Stream messages from the starting offsets, which are resolved on the first run only."""
        if starting_offsets not in STARTING_OFFSETS:
            raise ValueError(
                f"A stream starts at one of {STARTING_OFFSETS}, not at {starting_offsets!r}."
            )
        if not self._log.exists:
            backlog = self._topic.read().filter(lit(starting_offsets == "latest"))
            last_offsets = (
                backlog.groupBy("kafka_partition").max("kafka_offset").collect()
            )
            self._log.mark(
                {f"start {partition}": offset + 1 for partition, offset in last_offsets}
            )
        return self._topic.stream().filter(
            coalesce(col("kafka_offset") >= self._recorded("start"), lit(True))
        )

    def commit(self, last_offsets: Mapping[int, int]) -> None:
        """Mark each partition as processed up to and including the given offset."""
        stored_offsets = self._log.marks
        end_offsets = {
            f"committed {partition}": offset + 1
            for partition, offset in last_offsets.items()
        }
        if updates := {
            key: end
            for key, end in end_offsets.items()
            if key not in stored_offsets or end > stored_offsets[key]
        }:
            self._log.mark(updates)

    def lag(self) -> DataFrame:
        """Report each partition's offsets, lag, and skipped, consumed and pending message counts. Read-only."""
        offset = col("kafka_offset")
        start = self._recorded("start")
        committed = coalesce(self._recorded("committed"), start)
        status = (
            when(offset < start, "skipped")
            .when(offset < committed, "consumed")
            .otherwise("pending")
        )
        committed_offset = coalesce(F.max(committed), F.min(offset))
        end_offset = F.max(offset) + 1
        return (
            self._topic.read()
            .groupBy("kafka_partition")
            .agg(
                coalesce(F.max(start), F.min(offset)).alias("start_offset"),
                committed_offset.alias("committed_offset"),
                end_offset.alias("end_offset"),
                *(
                    count_if(status == name).alias(name)
                    for name in ("skipped", "consumed", "pending")
                ),
                (end_offset - committed_offset).alias("offset_lag"),
                F.min(when(status == "pending", col("appended_at"))).alias(
                    "oldest_pending_at"
                ),
            )
        )

    def _recorded(self, offset_type: str) -> Column:
        """Look up the stored offset of the given type for each message's partition, or null if there is none."""
        offsets = {
            key.split()[1]: offset
            for key, offset in self._log.marks.items()
            if key.startswith(offset_type)
        }
        map_entries = ", ".join(
            f"{partition}, {offset}L" for partition, offset in offsets.items()
        )
        return expr(
            f"try_element_at(CAST(map({map_entries}) AS map<int, bigint>), kafka_partition)"
        )
