"""Storage layout and hourly maintenance of the streaming pipeline's tables."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from skyledger.functions.times import HOUR, floor_timestamp
from skyledger.sources.table import Table
from skyledger.sources.topics import Topic
from skyledger.streaming import followers
from skyledger.streaming.ingest import MessageIngestor, dead_letter_table
from skyledger.streaming.producer import failed_response_table
from skyledger.streaming.rollups import DAILY, HOURLY, Rollup
from skyledger.streaming.store import RETENTION, ReadingStore

ROLLUPS = (HOURLY, DAILY)


class LiveTables:
    """The reading store and its related tables under a common root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = ReadingStore(spark, f"{root}/weather_readings")
        self.failed_answers = failed_response_table(spark, f"{root}/failed_answers")
        self.dead_letters = dead_letter_table(spark, f"{root}/dead_letters")
        self.hourly = HOURLY.table(spark, f"{root}/weather_hourly")
        self.daily = DAILY.table(spark, f"{root}/weather_daily")
        self.followers = {
            "alerts": followers.extreme_alerts_sink(spark, f"{root}/extreme_alerts"),
            "hourly": followers.hourly_statistics_sink(spark, f"{root}/live_hourly"),
        }

    def maintain(
        self,
        now: datetime,
        retention: timedelta = RETENTION,
        rollups: Sequence[Rollup] = ROLLUPS,
    ) -> None:
        """Refresh recent rollup buckets, then expire old readings. Must not run concurrently with ingestion.

        Rollup buckets are retained after their source readings expire.
        """
        for rollup, table in ((HOURLY, self.hourly), (DAILY, self.daily)):
            if rollup in rollups:
                rollup.refresh(
                    table, self.store.read(rollup.refresh_start(table, now), now), now
                )
        self.store.expire(now, retention)

    def hourly_upkeep(self, retention: timedelta = RETENTION) -> Callable[[], None]:
        """Return a `MessageIngestor.between_batches` callback that runs `maintain` once per wall-clock hour."""
        last_run_hour = None

        def maintain_if_due() -> None:
            nonlocal last_run_hour
            if (
                current_hour := floor_timestamp(datetime.now(UTC), HOUR)
            ) != last_run_hour:
                self.maintain(current_hour, retention)
                last_run_hour = current_hour

        return maintain_if_due

    def catch_up(
        self,
        topic: Topic,
        checkpoint: str,
        now: datetime,
        rollups: Sequence[Rollup] = ROLLUPS,
    ) -> None:
        """Ingest the topic's backlog, then run `maintain`. Safe to rerun after an interruption at any step."""
        MessageIngestor(self.store, self.dead_letters).drain(topic, checkpoint)
        self.maintain(now, rollups=rollups)

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by name."""
        tables = [
            self.store.table,
            self.failed_answers,
            self.dead_letters,
            self.hourly,
            self.daily,
        ]
        tables += [sink.table for sink in self.followers.values()]
        return {table.name: table for table in tables if table.exists}
