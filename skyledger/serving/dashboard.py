"""Queries for the live dashboard panels. Each takes the readings and the viewer's `Selection`."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit

from skyledger.functions.bands import bucketize
from skyledger.functions.keys import is_full_match
from skyledger.functions.times import HOUR, MINUTE, bucket_start, seconds_between
from skyledger.operators.ranking import number_distinct_rows
from skyledger.operators.reshape import unpivot_by_label, union_all
from skyledger.operators.winners import max_row_per_key
from skyledger.serving import colours
from skyledger.streaming.alerts import is_extreme

# The four metrics that have a chart and a gauge, mapped to their display names.
CHART_METRICS = {
    "main_temp": "temperature",
    "main_humidity": "humidity",
    "main_pressure": "pressure",
    "wind_speed": "wind_speed",
}
SUMMARY_LOOKBACK = 30 * MINUTE
# Sort key that determines the latest reading on a dashboard.
_RECORDING_ORDER = ("recorded_at", "reading_id")


@dataclass(frozen=True)
class Selection:
    """A viewer's selected time range (the `span` ending at `now`) and two optional filters.

    `governorates` is a regular expression that must match the full name. `partitions` is a
    comma-separated list of Kafka partition numbers and applies only to the throughput panel.
    """

    now: datetime
    span: timedelta = 6 * HOUR
    governorates: str | None = None
    partitions: str | None = None

    def has_governorate(self) -> Column:
        """Return a predicate that matches the selected governorates."""
        return (
            lit(True)
            if self.governorates is None
            else is_full_match(col("governorate"), self.governorates)
        )

    def has_partition(self) -> Column:
        """Return a predicate that matches the selected Kafka partitions."""
        if self.partitions is None:
            return lit(True)
        return col("kafka_partition").isin(
            [int(number) for number in self.partitions.split(",") if number.strip()]
        )

    def in_range(self, readings: DataFrame, clock: str = "recorded_at") -> DataFrame:
        """Filter to the selected governorates and time range (inclusive), using the timestamp column `clock`."""
        return readings.filter(
            col(clock).between(self.now - self.span, self.now) & self.has_governorate()
        )

    def younger_than(self, readings: DataFrame, age: timedelta) -> DataFrame:
        """Filter to the selected governorates and `event_time` after `now - age`, with no upper bound."""
        return readings.filter(
            (col("event_time") > self.now - age) & self.has_governorate()
        )


def filter_options(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return numbered options for both filters: all governorates, and the selected governorates' partitions."""
    pairs = readings.select("governorate", "kafka_partition").distinct()
    selected_pairs = pairs.filter(
        selection.has_governorate() & col("kafka_partition").isNotNull()
    )
    options = union_all(
        [
            pairs.selectExpr("'governorate' AS filter_name", "governorate"),
            selected_pairs.selectExpr(
                "'kafka_partition' AS filter_name", "kafka_partition"
            ),
        ]
    )
    return number_distinct_rows(
        options, "option_no", within=["filter_name"]
    ).selectExpr(
        "filter_name",
        "coalesce(governorate, string(kafka_partition)) AS option_value",
        "option_no",
    )


def temperature_map(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return each governorate's coordinates and temperature from its last stored reading in the time range."""
    panel_df = selection.in_range(readings).selectExpr(
        "governorate",
        "reading_id",
        "coord_lat AS latitude",
        "coord_lon AS longitude",
        "main_temp AS temperature",
        "weather_main",
        "weather_description",
    )
    colour = bucketize(col("temperature"), colours.TILE_THRESHOLDS["main_temp"])
    return max_row_per_key(panel_df, ["governorate"], ["reading_id"]).withColumn(
        "colour", colour
    )


def condition_tiles(readings: DataFrame, selection: Selection) -> DataFrame:
    """Unpivot the single latest reading into one row per tile. The result is empty if no readings match."""
    latest_df = (
        selection.in_range(readings).orderBy(*map(desc, _RECORDING_ORDER)).limit(1)
    )
    tiles = {
        name: [
            col(name).cast("double").alias("metric_value"),
            bucketize(col(name), thresholds).alias("colour"),
        ]
        for name, thresholds in colours.TILE_THRESHOLDS.items()
    }
    return latest_df.select(
        unpivot_by_label("metric", tiles), "governorate", "recorded_at"
    )


def gauge_levels(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return chart metrics and colours from each selected governorate's latest reading, regardless of age."""
    panel_df = readings.filter(selection.has_governorate()).select(
        "governorate", "event_time", *CHART_METRICS
    )
    gauges = CHART_METRICS | {"wind_speed": "wind"}
    colour_cols = {
        f"{name}_colour": bucketize(col(metric), colours.GAUGE_THRESHOLDS[metric])
        for metric, name in gauges.items()
    }
    return max_row_per_key(panel_df, ["governorate"], ["event_time"]).withColumns(
        colour_cols
    )


def statistics_table(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return each governorate's latest reading in the time range, rounded and renamed for display."""
    panel_df = selection.in_range(readings).select(
        "governorate", *_RECORDING_ORDER, *CHART_METRICS, "weather_main"
    )
    return max_row_per_key(panel_df, ["governorate"], _RECORDING_ORDER).selectExpr(
        "governorate",
        "round(main_temp, 1) AS temperature",
        "main_humidity AS humidity",
        "round(wind_speed, 2) AS wind_speed",
        "main_pressure AS pressure",
        "weather_main AS weather_condition",
        "recorded_at AS last_update",
    )


def newest_alerts(
    readings: DataFrame, selection: Selection, count: int = 50
) -> DataFrame:
    """Return the latest `count` extreme readings in the time range."""
    alerts = selection.in_range(readings).filter(is_extreme())
    panel_df = alerts.selectExpr(
        "reading_id",
        "governorate",
        "main_temp AS temperature",
        "wind_speed",
        "weather_main",
        "recorded_at",
    )
    return panel_df.orderBy(*map(desc, _RECORDING_ORDER)).limit(count)


def condition_distribution(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return the count and percentage of readings per weather condition in the time range."""
    counts = (
        selection.in_range(readings)
        .groupBy("weather_main")
        .agg(F.count("*").alias("reading_count"))
    )
    total = counts.agg(F.sum("reading_count")).scalar()
    return counts.withColumn("share_percent", col("reading_count") * 100 / total)


def metric_series(
    readings: DataFrame,
    selection: Selection,
    metrics: Mapping[str, str] = CHART_METRICS,
) -> DataFrame:
    """Unpivot readings in the time range to one row per reading and metric. `metrics` maps columns to labels."""
    values = {
        label: [col(column).cast("double").alias("metric_value")]
        for column, label in metrics.items()
    }
    return selection.in_range(readings).select(
        "reading_id", "governorate", "recorded_at", unpivot_by_label("metric", values)
    )


def temperature_trend(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return each governorate's temperature time series, with a colour per point."""
    colour = bucketize(col("main_temp"), colours.TEMPERATURE_TREND_THRESHOLDS)
    return selection.in_range(readings).select(
        "reading_id",
        "governorate",
        "recorded_at",
        col("main_temp").alias("temperature"),
        colour.alias("colour"),
    )


def legend_summary(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return summary statistics for the chart legends, one row per governorate and metric."""
    sort_key = f"struct({', '.join(_RECORDING_ORDER)})"

    def build_legend_stats(metric: str) -> Column:
        value = f"double({metric})"
        return expr(f"""struct(
                count({value}) AS points,
                max_by({value}, {sort_key}) AS last_value,
                max_by({value}, IF({value} IS NULL, NULL, {sort_key})) AS last_not_null,
                avg({value}) AS mean_value,
                min({value}) AS min_value,
                max({value}) AS max_value,
                sum({value}) AS sum_value
            ) AS {metric}""")

    wide_df = (
        selection.in_range(readings)
        .groupBy("governorate")
        .agg(*map(build_legend_stats, CHART_METRICS))
    )
    return wide_df.unpivot("governorate", None, "metric", "legend").select(
        "governorate", "metric", "legend.*"
    )


def instant_metrics(
    readings: DataFrame, selection: Selection, lookback: timedelta = HOUR
) -> DataFrame:
    """Return the latest non-null value of each chart metric per governorate within `lookback`."""
    recent_df = selection.younger_than(readings, lookback).filter(
        col("event_time") <= selection.now
    )
    latest_values = (
        expr(
            f"max_by(double({metric}), IF({metric} IS NULL, NULL, event_time)) AS {name}"
        )
        for metric, name in CHART_METRICS.items()
    )
    return (
        recent_df.filter(coalesce(*CHART_METRICS).isNotNull())
        .groupBy("governorate")
        .agg(*latest_values)
    )


def recent_summary(
    readings: DataFrame, selection: Selection, age: timedelta = SUMMARY_LOOKBACK
) -> DataFrame:
    """Return readings less than `age` old, with columns renamed for display."""
    metric_exprs = (f"{metric} AS {name}" for metric, name in CHART_METRICS.items())
    return selection.younger_than(readings, age).selectExpr(
        "governorate", "event_time", *metric_exprs, "weather_main AS weather_condition"
    )


def recent_wind(
    readings: DataFrame, selection: Selection, age: timedelta = HOUR
) -> DataFrame:
    """Return wind speeds and gauge colours for readings less than `age` old."""
    colour = bucketize(col("wind_speed"), colours.GAUGE_THRESHOLDS["wind_speed"]).alias(
        "colour"
    )
    return selection.younger_than(readings, age).select(
        "governorate", "event_time", "wind_speed", colour
    )


def partition_throughput(readings: DataFrame, selection: Selection) -> DataFrame:
    """Count readings stored per minute for each selected partition, with its total and mean per active minute."""
    minute_counts = (
        selection.in_range(readings, "processed_at")
        .filter(selection.has_partition())
        .groupBy(
            bucket_start("processed_at", MINUTE).alias("bucket"), "kafka_partition"
        )
        .agg(F.count("*").alias("reading_count"))
    )
    # Each window partition holds at most one row per minute of the time range.
    partition_window = Window.partitionBy("kafka_partition")
    return minute_counts.withColumns(
        {
            "partition_total": F.sum("reading_count").over(partition_window),
            "partition_mean": avg("reading_count").over(partition_window),
        }
    )


def partition_load(readings: DataFrame, selection: Selection) -> DataFrame:
    """Count readings per Kafka partition in the time range."""
    counts = (
        selection.in_range(readings)
        .groupBy("kafka_partition")
        .agg(F.count("*").alias("reading_count"))
    )
    return counts.withColumn(
        "colour", bucketize(col("reading_count"), colours.PARTITION_LOAD_THRESHOLDS)
    )


def processing_latency(readings: DataFrame, selection: Selection) -> DataFrame:
    """Return each reading's recording-to-storage latency in seconds; negative if the poller's clock ran ahead."""
    latency = seconds_between("recorded_at", "processed_at").alias("latency_seconds")
    panel_df = selection.in_range(readings).select(
        "reading_id", "governorate", "recorded_at", latency
    )
    return panel_df.withColumn(
        "colour", bucketize(col("latency_seconds"), colours.LATENCY_THRESHOLDS)
    )


# The `event_time` lookback per panel. Other panels filter on timestamps that do not reliably bound the event date.
EVENT_TIME_LOOKBACK = {
    instant_metrics: HOUR,
    recent_summary: SUMMARY_LOOKBACK,
    recent_wind: HOUR,
}
# Display sort order per panel; a '-' prefix means descending.
PANEL_SORT_COLUMNS = {
    filter_options: ("filter_name", "option_no"),
    temperature_map: ("governorate",),
    condition_tiles: ("metric",),
    gauge_levels: ("governorate",),
    statistics_table: ("governorate",),
    newest_alerts: ("-recorded_at", "-reading_id"),
    condition_distribution: ("-reading_count", "weather_main"),
    metric_series: (*_RECORDING_ORDER, "metric"),
    temperature_trend: _RECORDING_ORDER,
    legend_summary: ("governorate", "metric"),
    instant_metrics: ("governorate",),
    recent_summary: ("-event_time", "governorate"),
    recent_wind: ("event_time", "governorate"),
    partition_throughput: ("bucket", "kafka_partition"),
    partition_load: ("kafka_partition",),
    processing_latency: _RECORDING_ORDER,
}
