"""Downstream sinks that the ingest stream keeps in sync with the store.

After each batch, a sink receives the batch's keys and the stored readings for the affected hours. The
store is deduplicated by key, so redelivered messages and replayed batches are never double-counted.
Hours that have expired from the store are excluded, so a sink retains its existing rows for them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import HOUR, bucket_start, utc_date_sql
from skyledger.operators.upsert import compact_small_files, sync_partitions
from skyledger.sources.jdbc import JdbcTable
from skyledger.sources.table import Table
from skyledger.streaming.alerts import alerts_of
from skyledger.streaming.rollups import HOURLY
from skyledger.streaming.store import KEY_COLUMNS, BatchHours


class DownstreamSink(Protocol):
    """A sink that is kept in sync with the store."""

    def follow(self, keys: DataFrame, readings: DataFrame, hours: BatchHours) -> None:
        """Update the sink for `keys`, given all stored `readings` for the affected hours. Must be idempotent."""


@dataclass(frozen=True)
class DerivedTable:
    """A date-partitioned table in which each row is derived from the readings that share its `group` values.

    Only the groups affected by a batch are recomputed, and only files with changed rows are rewritten.
    """

    table: Table
    group: Mapping[str, Column]
    derive: Callable[[DataFrame], DataFrame]

    def follow(self, keys: DataFrame, readings: DataFrame, hours: BatchHours) -> None:
        group_keys = keys.withColumns(self.group).select(*self.group).distinct()
        derived_df = self.derive(
            readings.withColumns(self.group).join(
                group_keys, group_keys.columns, "left_semi"
            )
        )
        if hours:
            sync_partitions(
                self.table, hours.days_in(self.table), group_keys, derived_df
            )
            compact_small_files(self.table)
        else:
            self.table.declare(derived_df.schema)


@dataclass(frozen=True)
class DatabaseReplica:
    """A database replica of the store. Only missing keys are inserted, to avoid primary key violations."""

    target: JdbcTable

    def follow(self, keys: DataFrame, readings: DataFrame, hours: BatchHours) -> None:
        batch_df = readings.join(keys, list(KEY_COLUMNS), "left_semi").drop(
            "topic_position", "appended_at", "arrived_at"
        )
        self.target.append(batch_df.limit(0))
        if hours:
            existing_df = self.target.read("reading_id").filter(
                hours.cover("event_time")
            )
            self.target.append(
                batch_df.join(existing_df, list(KEY_COLUMNS), "left_anti")
            )


def hourly_statistics_sink(spark: SparkSession, path: str) -> DerivedTable:
    """Create an hourly statistics sink for readings that reached the topic within three hours of bucket start."""

    def aggregate_hourly(readings: DataFrame) -> DataFrame:
        return HOURLY.summarise(readings.filter(HOURLY.in_time("appended_at")))

    group_columns = {
        "bucket": bucket_start("event_time", HOUR),
        "governorate": col("governorate"),
    }
    return DerivedTable(HOURLY.table(spark, path), group_columns, aggregate_hourly)


def extreme_alerts_sink(spark: SparkSession, path: str) -> DerivedTable:
    """Create a sink that writes one alert per extreme reading, with no cutoff for late data."""
    table = Table(
        spark,
        path,
        utc_date_sql("event_time"),
        ("event_time", "governorate"),
        "event_date",
    )
    return DerivedTable(table, {name: col(name) for name in KEY_COLUMNS}, alerts_of)
