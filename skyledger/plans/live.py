"""Real-time pipeline plans: publishing, streaming ingestion, rollups and maintenance.

These streams process all available input and then stop. The same code runs continuously when started
with a trigger interval, as in `python -m skyledger ingest`.
"""

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from skyledger.functions.times import floor_timestamp
from skyledger.operators.ranking import number_distinct_rows
from skyledger.plans.inputs import NOW, InputTables
from skyledger.sources.table import Table
from skyledger.sources.topics import FileTopic, Topic
from skyledger.sources.workspace import new_work_dir
from skyledger.streaming import accounting, followers, producer, running
from skyledger.streaming.alerts import ALERT_MEASURES
from skyledger.streaming.ingest import MessageIngestor, dead_letter_table
from skyledger.streaming.messages import PAYLOAD_COLUMNS, decode
from skyledger.streaming.rollups import DAILY, HOURLY, Rollup
from skyledger.streaming.runner import StreamRun
from skyledger.streaming.store import ReadingStore

log = logging.getLogger(__name__)

# Default time range for `store_range_read`.
RANGE_START = datetime(2025, 10, 1, 6, tzinfo=UTC)
RANGE_END = datetime(2025, 11, 1, 6, tzinfo=UTC)


def partition_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places assigned to each topic partition, with totals."""
    return producer.members_by_partition(
        InputTables(spark, data_dir).table("place_partitions")
    )


def partition_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's position in its topic partition, with totals. Scales to any number of places."""
    return producer.places_by_partition(
        InputTables(spark, data_dir).table("place_partitions")
    )


def poll_cycle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success count, failure counts by type and duration of each polling cycle."""
    inputs = InputTables(spark, data_dir)
    return producer.cycle_metrics(
        inputs.table("provider_responses"), inputs.table("place_partitions")
    )


def producer_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid weather API responses and return each topic message with its decoded fields."""
    messages = decode(_publish_responses(InputTables(spark, data_dir)).read())
    return messages.selectExpr(
        "kafka_offset AS response_id",
        "governorate",
        "kafka_partition",
        "epoch_seconds",
        *PAYLOAD_COLUMNS,
        "msg_value"
    )


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty store with exactly-once semantics and return the stored readings."""
    store = _create_store(spark)
    _ingest(InputTables(spark, data_dir).topic(), store)
    return store.read().selectExpr(
        "governorate", "kafka_partition", "event_time", *PAYLOAD_COLUMNS
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid topic messages to a dead-letter table and return them with their rejection reasons."""
    dead_letters = dead_letter_table(spark, new_work_dir(spark, "dead-letters"))
    MessageIngestor(dead_letters=dead_letters, fields=()).drain(
        InputTables(spark, data_dir).topic(), new_work_dir(spark, "progress")
    )
    return dead_letters.read().drop("appended_at")


def stream_store_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a copy of the store, keeping existing rows; count inserts and conflicts per governorate."""
    inputs = InputTables(spark, data_dir)
    store = _create_store(spark)
    store.import_readings(inputs.table("weather_readings"))
    _ingest(inputs.topic(), store)
    return accounting.catch_up_summary(inputs.topic().read(), store.read())


def live_weather_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the API responses, then return each governorate's reading count and latest reading."""
    store = _create_store(spark)
    _ingest(_publish_responses(InputTables(spark, data_dir)), store)
    latest_reading = F.max(
        struct("event_time", "main_temp", "main_humidity", "wind_speed", "weather_main")
    )
    by_governorate = store.read().groupBy("governorate")
    return by_governorate.agg(
        max_by("kafka_partition", "event_time").alias("kafka_partition"),
        count("*").alias("reading_count"),
        latest_reading.alias("newest"),
    ).selectExpr("* EXCEPT (newest)", "newest.*")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and aggregate the topic by hour, allowing data up to three hours late; return the final table."""
    hourly_sink = followers.hourly_statistics_sink(spark, new_work_dir(spark, "hourly"))
    return _stream_to_derived_table(
        InputTables(spark, data_dir), hourly_sink, HOURLY.measures
    )


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per extreme reading on the topic, ignoring duplicates, and return the alert table."""
    alerts_sink = followers.extreme_alerts_sink(spark, new_work_dir(spark, "alerts"))
    return _stream_to_derived_table(
        InputTables(spark, data_dir), alerts_sink, ALERT_MEASURES
    )


def stream_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each governorate's latest reading from the topic and return the final table."""
    table = Table(spark, new_work_dir(spark, "latest"))
    running.start_latest_weather_stream(
        InputTables(spark, data_dir).topic().stream(),
        table,
        _create_available_now_config(spark),
    ).awaitTermination()
    return table.read()


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of stored readings by day, allowing data up to three days late; return the final table."""
    readings = InputTables(spark, data_dir).stream("weather_readings")
    table = DAILY.table_by_day(spark, new_work_dir(spark, "totals"))
    running.start_running_totals_stream(
        readings, DAILY, table, _create_available_now_config(spark)
    ).awaitTermination()
    return DAILY.finish(table.read())


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each hourly window once, after a three-hour watermark closes it, and return the closed windows."""
    readings = InputTables(spark, data_dir).stream("weather_readings")
    table = _create_rollup_table(spark, HOURLY)
    query = running.start_closed_buckets_stream(
        readings, HOURLY, table, _create_available_now_config(spark)
    )
    query.awaitTermination()
    log.info(
        "Readings came for a closed hour %d times.",
        running.count_dropped_by_watermark(query),
    )
    return table.read()


def stream_partition_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running statistics and approximate distinct governorate counts per partition; return the final table."""
    readings = InputTables(spark, data_dir).stream("weather_readings")
    table = Table(spark, new_work_dir(spark, "partitions"))
    running.start_partition_statistics_stream(
        readings, table, _create_available_now_config(spark)
    ).awaitTermination()
    return table.read()


def weather_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly rollup of all stored readings."""
    return _build_full_rollup(InputTables(spark, data_dir), HOURLY)


def weather_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily rollup of all stored readings."""
    return _build_full_rollup(InputTables(spark, data_dir), DAILY)


def weather_hourly_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the hourly rollup as of an hour ago, refresh its recent buckets and return the table."""
    return _build_rollup_incrementally(InputTables(spark, data_dir), HOURLY, now)


def weather_daily_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the daily rollup as of a day ago, run the latest midnight refresh and return the table."""
    return _build_rollup_incrementally(InputTables(spark, data_dir), DAILY, now)


def readings_retention(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Apply 90-day retention to a copy of the readings and return daily row counts before and after."""
    store = _create_store(spark)
    readings = InputTables(spark, data_dir).table("weather_readings")
    store.import_readings(readings)
    store.expire(now)
    return accounting.retention_summary(readings, store.read())


def store_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Copy the readings into a store and read a range with partition pruning; return numbered rows in time order."""
    store = _create_store(spark)
    store.import_readings(InputTables(spark, data_dir).table("weather_readings"))
    measures = (
        "main_temp",
        "main_humidity",
        "main_pressure",
        "wind_speed",
        "weather_main",
    )
    readings = store.read(start, end).filter(col("event_time").between(start, end))
    series = number_distinct_rows(
        readings.select("event_time", "governorate", "reading_id", *measures),
        "series_position",
    )
    result = series.select(
        "series_position", "reading_id", "event_time", "governorate", *measures
    )
    return result.orderBy("series_position")


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings stored too late for the hourly and daily refreshes, per day and partition."""
    return accounting.late_readings(
        InputTables(spark, data_dir).table("weather_readings")
    )


def _create_store(spark: SparkSession) -> ReadingStore:
    return ReadingStore(spark, new_work_dir(spark, "store"))


def _create_rollup_table(spark: SparkSession, rollup: Rollup) -> Table:
    return rollup.table(spark, new_work_dir(spark, "rollup"))


def _create_available_now_config(spark: SparkSession) -> StreamRun:
    return StreamRun(new_work_dir(spark, "progress"), interval=None)


def _publish_responses(inputs: InputTables) -> FileTopic:
    topic = FileTopic(inputs.spark, new_work_dir(inputs.spark, "topic"))
    failed_responses = producer.failed_response_table(
        inputs.spark, new_work_dir(inputs.spark, "failed-answers")
    )
    producer.publish(
        inputs.table("provider_responses"),
        inputs.table("place_partitions"),
        topic,
        failed_responses,
    )
    return topic


def _ingest(topic: Topic, store: ReadingStore) -> None:
    spark = store.table.spark
    dead_letters = dead_letter_table(spark, new_work_dir(spark, "dead-letters"))
    MessageIngestor(store, dead_letters).drain(topic, new_work_dir(spark, "progress"))


def _stream_to_derived_table(
    inputs: InputTables, sink: followers.DerivedTable, fields: Collection[str]
) -> DataFrame:
    ingestor = MessageIngestor(
        _create_store(inputs.spark), followers=[sink], fields=fields
    )
    ingestor.drain(inputs.topic(), new_work_dir(inputs.spark, "progress"))
    return sink.table.read()


def _build_full_rollup(inputs: InputTables, rollup: Rollup) -> DataFrame:
    table = _create_rollup_table(inputs.spark, rollup)
    table.overwrite(rollup.summarise(inputs.table("weather_readings")))
    return table.read()


def _build_rollup_incrementally(
    inputs: InputTables, rollup: Rollup, now: datetime
) -> DataFrame:
    table = _create_rollup_table(inputs.spark, rollup)
    readings = inputs.table("weather_readings")
    latest_refresh_time = floor_timestamp(now, rollup.width)
    for refresh_time in (latest_refresh_time - rollup.width, latest_refresh_time):
        rollup.refresh(
            table, readings.filter(col("processed_at") <= refresh_time), refresh_time
        )
    return table.read()
