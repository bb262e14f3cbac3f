"""Views, dashboard panels and monitoring checks over stored readings. A panel's time range is the last six hours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.inputs import NOW, InputTables
from skyledger.serving import dashboard, monitoring, views
from skyledger.serving.dashboard import Selection

DEFAULT_FILTER = Selection(NOW)
GOVERNORATES_A_TO_M_FILTER = Selection(NOW, governorates="[A-M].*")
PARTITIONS_0_AND_2_FILTER = Selection(NOW, partitions="0,2")


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored reading for each governorate."""
    return views.latest_weather(_load_readings(spark, data_dir))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reading count, governorates, time span and mean temperature per topic partition."""
    return views.partition_stats(_load_readings(spark, data_dir))


def governorate_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time temperature statistics per governorate, ranked warmest first."""
    return views.ranked_temperature_stats(_load_readings(spark, data_dir))


def store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total size and time span of the store."""
    return views.store_metrics(_load_readings(spark, data_dir))


def recent_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 24 hourly averages for each governorate."""
    return views.recent_hourly_averages(_load_readings(spark, data_dir))


def newest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten readings in the store."""
    return views.newest_readings(_load_readings(spark, data_dir))


def readings_celsius_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, converting any Kelvin temperatures to Celsius."""
    return views.convert_to_celsius(_load_readings(spark, data_dir))


def minute_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and humidity per minute across all governorates."""
    return views.minute_trends(_load_readings(spark, data_dir))


def temperature_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature by governorate and hour of day."""
    return views.temperature_heatmap(_load_readings(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency percentiles per partition and the share of readings within the 30-second target."""
    return views.latency_percentiles(_load_readings(spark, data_dir))


def dashboard_filter_options(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = GOVERNORATES_A_TO_M_FILTER,
) -> DataFrame:
    """Return the options for the governorate filter and its dependent partition filter."""
    return dashboard.filter_options(_load_readings(spark, data_dir), selection)


def current_temperature_map(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return each governorate's coordinates, last stored temperature and map colour."""
    return dashboard.temperature_map(_load_readings(spark, data_dir), selection)


def current_condition_tiles(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return the seven single-value tiles for the latest reading, with threshold colours."""
    return dashboard.condition_tiles(_load_readings(spark, data_dir), selection)


def governorate_gauge_levels(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return each governorate's latest temperature, humidity, pressure and wind speed, with gauge colours."""
    return dashboard.gauge_levels(_load_readings(spark, data_dir), selection)


def governorate_stats_table(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return each governorate's latest reading in the time range, with columns rounded and renamed for display."""
    return dashboard.statistics_table(_load_readings(spark, data_dir), selection)


def extreme_weather_alerts(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return the latest 50 readings in the time range with extreme temperature, wind or conditions."""
    return dashboard.newest_alerts(_load_readings(spark, data_dir), selection)


def condition_distribution(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return the count and share of each weather condition in the time range."""
    return dashboard.condition_distribution(_load_readings(spark, data_dir), selection)


def temperature_humidity_series(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = GOVERNORATES_A_TO_M_FILTER,
) -> DataFrame:
    """Return temperature and humidity for the selected governorates in long format, for a combined chart."""
    labels = {"main_temp": "Temperature", "main_humidity": "Humidity"}
    return dashboard.metric_series(_load_readings(spark, data_dir), selection, labels)


def charted_metric_series(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return the temperature, humidity, pressure and wind time series in long format."""
    return dashboard.metric_series(_load_readings(spark, data_dir), selection)


def temperature_trend_series(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return each governorate's temperature series over the time range, with a threshold colour per point."""
    return dashboard.temperature_trend(_load_readings(spark, data_dir), selection)


def series_legend_summary(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return the last value, mean, min, max and sum of each governorate's four charted series."""
    return dashboard.legend_summary(_load_readings(spark, data_dir), selection)


def instant_metrics_table(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return the latest values of the four charted series within the last hour, as one row per governorate."""
    return dashboard.instant_metrics(_load_readings(spark, data_dir), selection)


def recent_readings_summary(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return all readings from the last 30 minutes."""
    return dashboard.recent_summary(_load_readings(spark, data_dir), selection)


def recent_wind_series(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return wind speeds from the last hour, with threshold colours."""
    return dashboard.recent_wind(_load_readings(spark, data_dir), selection)


def partition_throughput(
    spark: SparkSession, data_dir: str, selection: Selection = PARTITIONS_0_AND_2_FILTER
) -> DataFrame:
    """Count readings stored per minute for the selected partitions, with each partition's total and mean."""
    return dashboard.partition_throughput(_load_readings(spark, data_dir), selection)


def partition_row_counts(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return the distribution of readings across partitions within the time range."""
    return dashboard.partition_load(_load_readings(spark, data_dir), selection)


def processing_latency(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_FILTER
) -> DataFrame:
    """Return each reading's latency from event time to processing time, with its threshold colour."""
    return dashboard.processing_latency(_load_readings(spark, data_dir), selection)


def stream_health_monitor(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the hourly health check on the topic, producer and store. Fails only if the topic or store is missing."""
    return monitoring.check_health(
        InputTables(spark, data_dir).topic().read(),
        _load_readings(spark, data_dir),
        now,
    )


def readings_quality_check(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check coverage, volume and mean temperature over the last six hours, logging issues as warnings."""
    return monitoring.check_quality(_load_readings(spark, data_dir), now)


def readings_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the six-hour data quality check for every full hour in the store's history."""
    return monitoring.quality_history(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).table("weather_readings")
