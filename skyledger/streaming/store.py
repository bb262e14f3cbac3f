"""Storage for live readings, unique by governorate and event time and partitioned by UTC date."""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from skyledger.functions.times import to_epoch_day, utc_date_sql
from skyledger.operators.upsert import compact_small_files, rewrite_files
from skyledger.session import cached
from skyledger.sources.table import Table

log = logging.getLogger(__name__)

KEY_COLUMNS = ("governorate", "event_time")
RETENTION = timedelta(days=90)
# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33
# Bounds over 100,000 years from the epoch are compared as numbers, since pushing them down as timestamps can overflow.
_FAR_HOURS = 10**9


class BatchHours:
    """The UTC hours covered by a batch of readings, as hours since the Unix epoch."""

    def __init__(self, epoch_hours: Collection[int]):
        self.numbers = sorted(epoch_hours)

    def __bool__(self) -> bool:
        return bool(self.numbers)

    def days_in(self, table: Table) -> set[str]:
        """Return the table's daily partitions that overlap these hours."""
        epoch_days = {hour // 24 for hour in self.numbers}
        return {day for day in table.partitions if to_epoch_day(day) in epoch_days}

    def spans(self) -> list[tuple[int, int]]:
        """Group consecutive hours into half-open [start, end) ranges."""
        hours = set(self.numbers)
        starts = [hour for hour in self.numbers if hour - 1 not in hours]
        ends = [hour + 1 for hour in self.numbers if hour + 1 not in hours]
        return list(zip(starts, ends))

    def cover(self, time_column: str) -> Column:
        """Build a predicate that restricts `time_column` to these hours and supports Parquet and JDBC pushdown."""

        def build_comparison(operator: str, hour: int) -> str:
            if abs(hour) < _FAR_HOURS:
                return f"{time_column} {operator} timestamp_seconds({hour * 3600})"
            return f"unix_seconds({time_column}) {operator} {hour * 3600}"

        predicates = [
            f"{build_comparison('>=', start)} AND {build_comparison('<', end)}"
            for start, end in self.spans()
        ]
        return expr(_build_balanced_or(predicates or ["false"]))


class ReadingStore:
    """Wrapper around the readings table that enforces key uniqueness and retention."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            utc_date_sql("event_time"),
            ("event_time", "governorate"),
            "event_date",
        )

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the daily partitions from `since` to `until` inclusive, pruning the rest before file listing.

        Raises `FileNotFoundError` if the store does not exist.
        """
        if not self.table.exists:
            raise FileNotFoundError(f"The store does not exist: {self.table.path}")
        days = (
            day
            for day in self.table.partitions
            if not since or to_epoch_day(day) >= to_epoch_day(since)
        )
        return self.table.read(
            {
                day
                for day in days
                if not until or to_epoch_day(day) <= to_epoch_day(until)
            }
        )

    def read_hours(self, hours: BatchHours) -> DataFrame:
        """Return the readings whose event time falls in the given hours."""
        return self.table.read(hours.days_in(self.table)).filter(
            hours.cover("event_time")
        )

    def retained(self, hours: BatchHours) -> BatchHours:
        """Return the subset of `hours` that has not been expired and is therefore complete in the store."""
        cutoff_day = self.table.marks.get("first_kept_day")
        return BatchHours(
            [
                hour
                for hour in hours.numbers
                if cutoff_day is None or hour // 24 >= cutoff_day
            ]
        )

    def import_readings(self, readings: DataFrame) -> None:
        """Seed an empty store with another store's readings. Messages never overwrite imported rows."""
        if self.table.chunks():
            raise FileExistsError(
                f"The store at {self.table.path} already holds readings."
            )
        last_id = readings.agg(F.max("reading_id")).first()[0] or 0
        null_position = lit(None).cast(
            "struct<kafka_partition: int, kafka_offset: bigint>"
        )
        self.table.append(
            readings.withColumn("topic_position", null_position),
            {"last_id": max(last_id, 0)},
        )

    def add(self, readings: DataFrame, hours: BatchHours) -> None:
        """Upsert Kafka readings for the given hours, keeping the row with the lowest `topic_position` per key.

        Deduplication uses the table rather than streaming state, so no watermark limits how late a
        duplicate may arrive, and the result is independent of batch boundaries, restarts and replays.
        New keys get increasing IDs in arrival order; existing keys always keep their ID and `arrived_at`.
        """
        deduplicated = _deduplicate_readings(readings)
        self.table.declare(_to_store_schema(deduplicated, lit(0)).schema)
        if not hours:
            return
        stored = self.table.read_chunks(
            self.table.chunks(hours.days_in(self.table))
        ).filter(hours.cover("event_time"))
        existing = stored.select(
            *KEY_COLUMNS,
            struct("reading_id", "arrived_at", "topic_position", "file").alias("held"),
        )
        upserts = deduplicated.join(existing, list(KEY_COLUMNS), "left").filter(
            "held IS NULL OR topic_position < held.topic_position"
        )
        # Number the sorted rows within each Spark partition, then offset by the row counts of preceding partitions.
        with cached(
            upserts.orderBy("arrival").withColumn(
                "row_id", monotonically_increasing_id()
            )
        ) as changes:
            partition_id = shiftright("row_id", _ROW_BITS).cast("int")
            row_counts = Counter()
            files = set()
            for partition, file, row_count in (
                changes.groupBy(partition_id, "held.file").count().collect()
            ):
                row_counts[partition] += row_count
                files.add(file)
            if row_counts:
                last_id = self.table.marks.get("last_id", 0)
                id_offsets = list(
                    accumulate(
                        (
                            row_counts[partition]
                            for partition in range(max(row_counts) + 1)
                        ),
                        initial=last_id,
                    )
                )
                next_id = (
                    lit(id_offsets)[partition_id] + col("row_id") % 2**_ROW_BITS + 1
                )
                changed_rows = _to_store_schema(changes, next_id).withColumns(
                    {
                        name: coalesce(f"held.{name}", name)
                        for name in ("reading_id", "arrived_at")
                    }
                )
                marks = {"last_id": id_offsets[-1]}
                rewrite_files(
                    self.table,
                    files - {None},
                    changes.select(*KEY_COLUMNS),
                    changed_rows.drop("held", "row_id"),
                    marks,
                )
        compact_small_files(self.table)

    def expire(self, now: datetime, retention: timedelta = RETENTION) -> list[str]:
        """Drop and return the daily partitions that ended at least `retention` ago, leaving the rest untouched."""
        cutoff_day = to_epoch_day(now - retention)
        expired = [
            day for day in self.table.partitions if to_epoch_day(day) < cutoff_day
        ]
        marks = {
            "first_kept_day": max(
                cutoff_day, self.table.marks.get("first_kept_day", cutoff_day)
            )
        }
        self.table.drop(set(expired), marks)
        log.info("Dropped %d days from the store.", len(expired))
        return expired


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the reading with the lowest topic position per key, along with the key's earliest `arrival`."""
    value_columns = [
        name
        for name in readings.columns
        if name not in (*KEY_COLUMNS, "topic_position")
    ]
    aggregated = readings.groupBy(*KEY_COLUMNS).agg(
        F.min(struct("topic_position", *value_columns)).alias("winner"),
        F.min(struct("appended_at", "topic_position")).alias("arrival"),
    )
    return aggregated.selectExpr(
        *(
            name if name in KEY_COLUMNS else f"winner.`{name}`"
            for name in readings.columns
        ),
        "arrival",
    )


def _to_store_schema(df: DataFrame, reading_id: Column) -> DataFrame:
    audit_columns = col("arrival.appended_at").alias(
        "arrived_at"
    ), current_timestamp().alias("processed_at")
    return df.select(
        reading_id.cast("bigint").alias("reading_id"), "*", *audit_columns
    ).drop("arrival")


def _build_balanced_or(predicates: Sequence[str]) -> str:
    """Combine SQL predicates with OR, balancing the expression tree to keep it shallow."""
    mid = len(predicates) // 2
    return (
        f"({_build_balanced_or(predicates[:mid])} OR {_build_balanced_or(predicates[mid:])})"
        if mid
        else predicates[0]
    )
