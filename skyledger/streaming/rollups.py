"""Hourly and daily rollups per governorate: full builds, incremental refreshes and per-batch aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr, pmod, unix_micros

from skyledger.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    bucket_start,
    floor_timestamp,
    utc_date_sql,
)
from skyledger.operators.upsert import replace_where
from skyledger.sources.table import Table

GROUP_KEYS = ("bucket", "governorate")

# Maps each output column to a SQL aggregate function (count, sum, avg, min or max) and its input column.
Statistics = Mapping[str, tuple[str, str]]


def build_aggregates(statistics: Statistics) -> list[Column]:
    """Build an aliased aggregate expression for each statistic."""
    return [
        expr(f"{agg_func}({column}) AS {name}")
        for name, (agg_func, column) in statistics.items()
    ]


@dataclass(frozen=True)
class Rollup:
    """Statistics aggregated over tumbling UTC windows (buckets).

    A refresh looks back `reach` buckets and excludes the latest `held_back`, which are still receiving data.
    """

    width: timedelta
    statistics: Statistics
    reach: int = 3
    held_back: int = 1

    @property
    def measures(self) -> list[str]:
        """The input columns required to compute the statistics."""
        return [column for _, column in self.statistics.values() if column != "*"]

    def table(self, spark: SparkSession, path: str) -> Table:
        """Return a target table for `refresh`, partitioned by day for sub-daily buckets and by month otherwise."""
        if self.width < DAY:
            return self.table_by_day(spark, path)
        return Table(
            spark,
            path,
            f"trunc({utc_date_sql('bucket')}, 'month')",
            GROUP_KEYS,
            "bucket_month",
        )

    def table_by_day(self, spark: SparkSession, path: str) -> Table:
        """Return a table for streaming updates, partitioned by day so that a batch only touches its own dates."""
        return Table(spark, path, utc_date_sql("bucket"), GROUP_KEYS, "bucket_date")

    def summarise(self, readings: DataFrame) -> DataFrame:
        """Aggregate readings into one row per bucket and governorate."""
        return self._grouped(readings).agg(*build_aggregates(self.statistics))

    def in_time(self, arrival_column: str) -> Column:
        """Return a predicate for readings whose `arrival_column` is early enough for a refresh of their bucket."""
        event_micros = unix_micros("event_time")
        width_micros = self.width // MICROSECOND
        return (
            unix_micros(arrival_column)
            - self.reach * width_micros
            + pmod(event_micros, width_micros)
            <= event_micros
        )

    def refresh_start(self, table: Table, now: datetime) -> datetime | None:
        """Return the first bucket to recompute at `now`, or None for a new table, which needs a full build.

        If refreshes were missed, resume from the end of the last one so that no bucket is skipped.
        """
        if not table.exists:
            return None
        start = floor_timestamp(now, self.width) - self.reach * self.width
        return min(
            start,
            datetime.fromisoformat(table.marks.get("refreshed_until", str(start))),
        )

    def refresh(self, table: Table, readings: DataFrame, now: datetime) -> None:
        """Recompute recent buckets to include late-arriving readings. Only the affected partitions are rewritten."""
        start = self.refresh_start(table, now)
        end = floor_timestamp(now, self.width) - self.held_back * self.width
        eligible_df = readings.filter(col("event_time") < end)
        metadata = {"refreshed_until": str(end)}
        if start is None:
            table.overwrite(self.summarise(eligible_df), metadata)
            return
        days = (
            (start + i * self.width).date() for i in range((end - start) // self.width)
        )
        partitions = {
            str(day if self.width < DAY else day.replace(day=1)) for day in days
        }
        is_stale = (col("bucket") >= start) & (col("bucket") < end)
        replace_where(
            table,
            partitions,
            is_stale,
            self.summarise(eligible_df.filter(col("event_time") >= start)),
            metadata,
        )

    def totals(self, readings: DataFrame) -> DataFrame:
        """Compute mergeable partial aggregates, representing each average as a sum and a count."""
        return self._grouped(readings).agg(*build_aggregates(self._additive()))

    def add_up(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates from `totals` into one row per bucket and governorate."""
        merge_stats = {
            name: ("sum" if agg_func == "count" else agg_func, name)
            for name, (agg_func, _) in self._additive().items()
        }
        return partial_aggregates.groupBy(*GROUP_KEYS).agg(
            *build_aggregates(merge_stats)
        )

    def finish(self, partial_aggregates: DataFrame) -> DataFrame:
        """Convert partial aggregates to final statistics, matching the output of `summarise`."""
        select_exprs = [
            (
                f"try_divide({name}_sum, {name}_count) AS {name}"
                if agg_func == "avg"
                else name
            )
            for name, (agg_func, _) in self.statistics.items()
        ]
        return partial_aggregates.selectExpr(*GROUP_KEYS, *select_exprs)

    def _grouped(self, readings: DataFrame) -> GroupedData:
        return readings.groupBy(
            bucket_start("event_time", self.width).alias("bucket"), "governorate"
        )

    def _additive(self) -> Statistics:
        partial_stats = {}
        for name, (agg_func, column) in self.statistics.items():
            if agg_func == "avg":
                partial_stats |= {
                    f"{name}_sum": ("sum", column),
                    f"{name}_count": ("count", column),
                }
            else:
                partial_stats[name] = (agg_func, column)
        return partial_stats


_COMMON_STATISTICS = {
    "reading_count": ("count", "*"),
    "avg_temperature": ("avg", "main_temp"),
    "min_temperature": ("min", "main_temp_min"),
    "max_temperature": ("max", "main_temp_max"),
    "avg_humidity": ("avg", "main_humidity"),
    "avg_wind_speed": ("avg", "wind_speed"),
    "avg_pressure": ("avg", "main_pressure"),
}
HOURLY = Rollup(HOUR, {**_COMMON_STATISTICS, "avg_visibility": ("avg", "visibility")})
DAILY = Rollup(DAY, {**_COMMON_STATISTICS, "max_cloudiness": ("max", "clouds_all")})
