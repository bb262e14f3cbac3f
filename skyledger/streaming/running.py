"""Streaming queries that maintain running aggregates independently of the reading store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    unix_seconds,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.upsert import insert_new, compact_small_files, upsert
from skyledger.operators.winners import min_row_per_key
from skyledger.session import cached
from skyledger.sources.table import Table
from skyledger.streaming.messages import decode, extract_readings
from skyledger.streaming.rollups import GROUP_KEYS, Rollup, build_aggregates
from skyledger.streaming.runner import StreamRun
from skyledger.streaming.store import KEY_COLUMNS

# Non-key columns exposed for each governorate's latest reading.
LATEST_FIELDS = (
    "main_temp",
    "main_feels_like",
    "main_humidity",
    "wind_speed",
    "weather_main",
    "weather_description",
    "clouds_all",
    "visibility",
    "recorded_at",
)
# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_BITS = 14


def start_latest_weather_stream(
    messages: DataFrame, table: Table, config: StreamRun
) -> StreamingQuery:
    """Maintain the latest reading per governorate, breaking ties by the lowest topic position.

    State is limited to one row per governorate, so no watermark is needed.
    """
    readings = extract_readings(decode(messages, LATEST_FIELDS)).selectExpr(
        *KEY_COLUMNS, *LATEST_FIELDS, "topic_position"
    )
    readings_with_age = readings.withColumn("age", -unix_seconds("event_time"))
    latest = min_row_per_key(
        readings_with_age, ["governorate"], ["age", "topic_position"]
    ).drop("age", "topic_position")
    table.declare(latest.schema)
    return config.start(
        latest, lambda batch_df, _: upsert(table, batch_df, ["governorate"]), "update"
    )


def start_partition_statistics_stream(
    readings: DataFrame, table: Table, config: StreamRun
) -> StreamingQuery:
    """Maintain one row of statistics per Kafka partition.

    Uses a fixed-size HyperLogLog sketch, since an exact distinct count would keep every governorate name in state.
    """
    governorate_sketch = hll_sketch_agg(xxhash64("governorate"), SKETCH_BITS)
    statistics = readings.groupBy("kafka_partition").agg(
        count("*").alias("total_records"),
        hll_sketch_estimate(governorate_sketch).alias("governorate_estimate"),
        F.min("event_time").alias("first_reading"),
        F.max("event_time").alias("last_reading"),
        avg("main_temp").alias("avg_temperature"),
    )
    table.declare(statistics.schema)
    return config.start(
        statistics, lambda batch_df, _: table.overwrite(batch_df), "complete"
    )


def start_running_totals_stream(
    readings: DataFrame, rollup: Rollup, table: Table, config: StreamRun
) -> StreamingQuery:
    """Merge each micro-batch into a table of `rollup.totals`; use `rollup.finish` to get the final aggregates.

    Lateness is based on each reading's `processed_at` rather than a watermark, so arrival order does not
    affect the result. The table is the only state, and a batch updates only the buckets it has data for.
    The batch ID is committed with the rows to make replays idempotent.
    """
    on_time_readings = readings.filter(rollup.in_time("processed_at")).select(
        "governorate", "event_time", *rollup.measures
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if table.marks.get("stream_id", stream_id) != stream_id:
            raise ValueError(
                f"{table.path} was filled from another checkpoint; its readings would count twice."
            )
        if batch_id <= table.marks.get("batch_id", -1):
            return
        batch_totals = rollup.totals(batch_df)
        marks = {"stream_id": stream_id, "batch_id": batch_id}
        if not table.chunks():
            table.append(batch_totals, marks)
            return
        with cached(batch_totals):
            existing_totals = table.read(table.partition_sizes(batch_totals)).join(
                batch_totals, list(GROUP_KEYS), "left_semi"
            )
            upsert(
                table,
                rollup.add_up(batch_totals.unionByName(existing_totals)),
                GROUP_KEYS,
                marks=marks,
            )
        compact_small_files(table)

    table.declare(rollup.totals(on_time_readings).schema)
    return config.start(on_time_readings, merge_batch)


def start_closed_buckets_stream(
    readings: DataFrame, rollup: Rollup, table: Table, config: StreamRun
) -> StreamingQuery:
    """Write each time bucket once, when the latest event time is `rollup.reach` buckets past its end.

    Readings for a closed bucket are dropped, as reported by `count_dropped_by_watermark`. This suits consumers
    that cannot handle updates. Readings whose event time is more than one bucket ahead of `processed_at` are
    filtered out, since they would advance the watermark and close all earlier buckets prematurely.
    """
    window_seconds = int(rollup.width.total_seconds())
    seconds_ahead = unix_seconds("event_time") - unix_seconds("processed_at")
    closed_buckets = (
        readings.filter(coalesce(seconds_ahead <= window_seconds, lit(True)))
        .select("governorate", "event_time", *rollup.measures)
        .withWatermark("event_time", f"{rollup.reach * window_seconds} seconds")
        .groupBy(window("event_time", f"{window_seconds} seconds"), "governorate")
        .agg(*build_aggregates(rollup.statistics))
        .select(col("window.start").alias("bucket"), "governorate", *rollup.statistics)
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                insert_new(table, batch_df, GROUP_KEYS)

    table.declare(closed_buckets.schema)
    return config.start(closed_buckets, write_batch)


def count_dropped_by_watermark(query: StreamingQuery) -> int:
    """Count the late (bucket, governorate) groups dropped by the watermark, summed over recent micro-batches."""
    return sum(
        state.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for state in progress.stateOperators
    )
