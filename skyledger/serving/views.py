"""Views over all stored readings. Each takes the readings and returns a lazily evaluated DataFrame."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    row_number,
    stddev_samp,
)

from skyledger.functions.measures import ZERO_CELSIUS_IN_KELVIN, as_celsius, is_kelvin
from skyledger.functions.statistics import percentile_columns, percentiles
from skyledger.functions.times import (
    MINUTE,
    bucket_start,
    seconds_between,
    utc_date,
    utc_hour,
)
from skyledger.operators.ranking import add_ranks
from skyledger.operators.winners import max_row_per_key
from skyledger.streaming.rollups import HOURLY
from skyledger.streaming.running import LATEST_FIELDS

# A reading should be stored within this many seconds of being recorded.
FRESHNESS_SLO_SECONDS = 30

_CELSIUS_NAMES = {
    "main_temp": "temp_c",
    "main_feels_like": "feels_like_c",
    "main_temp_min": "temp_min_c",
    "main_temp_max": "temp_max_c",
}


def latest_weather(readings: DataFrame) -> DataFrame:
    """Return the latest reading per governorate. Nulls are not forward-filled from older readings."""
    projected_df = readings.select("governorate", "event_time", *LATEST_FIELDS)
    return max_row_per_key(projected_df, ["governorate"], ["event_time"])


def partition_stats(readings: DataFrame) -> DataFrame:
    """Return the row count, exact distinct governorate count, time range and mean temperature per Kafka partition."""
    return readings.groupBy("kafka_partition").agg(
        F.count("*").alias("total_records"),
        count_distinct("governorate").alias("governorate_count"),
        F.min("event_time").alias("first_reading"),
        F.max("event_time").alias("last_reading"),
        avg("main_temp").alias("avg_temperature"),
    )


def temperature_stats(readings: DataFrame) -> DataFrame:
    """Return all-time temperature statistics per governorate, including the sample standard deviation."""
    return readings.groupBy("governorate").agg(
        F.count("*").alias("total_readings"),
        avg("main_temp").alias("avg_temp"),
        F.min("main_temp_min").alias("all_time_min"),
        F.max("main_temp_max").alias("all_time_max"),
        stddev_samp("main_temp").alias("temp_stddev"),
        F.min("event_time").alias("first_reading"),
        F.max("event_time").alias("last_reading"),
    )


def ranked_temperature_stats(readings: DataFrame) -> DataFrame:
    """Return `temperature_stats` with a `warmth_rank` column, where 1 is the warmest governorate."""
    return add_ranks(temperature_stats(readings), {"warmth_rank": -col("avg_temp")})


def store_metrics(readings: DataFrame) -> DataFrame:
    """Return one row with the store's record count, governorate count and time range."""
    return readings.agg(
        F.count("*").alias("total_records"),
        count_distinct("governorate").alias("unique_governorates"),
        F.min("event_time").alias("first_record"),
        F.max("event_time").alias("last_record"),
    )


def recent_hourly_averages(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Return each governorate's latest `hours` non-empty hourly rollups, regardless of age. `recency` starts at 1."""
    recency = row_number().over(
        Window.partitionBy("governorate").orderBy(desc("bucket"))
    )
    metric_cols = ("reading_count", "avg_temperature", "avg_humidity", "avg_wind_speed")
    ranked_df = HOURLY.summarise(readings).select(
        "governorate", "bucket", recency.alias("recency"), *metric_cols
    )
    return ranked_df.filter(col("recency") <= hours)


def newest_readings(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest `count` readings across all governorates, breaking ties by most recently stored."""
    newest_first = (desc("event_time"), desc("reading_id"))
    projected_df = readings.select(
        "reading_id", "governorate", "main_temp", "weather_main", "event_time"
    )
    recency = row_number().over(Window.orderBy(*newest_first))
    return (
        projected_df.orderBy(*newest_first)
        .limit(count)
        .select(recency.alias("recency"), "*")
    )


def convert_to_celsius(readings: DataFrame) -> DataFrame:
    """Convert the four temperature columns to Celsius and flag rows where any was stored in Kelvin."""
    return readings.select(
        "reading_id",
        "governorate",
        "event_time",
        *(
            as_celsius(col(source_col)).alias(output_col)
            for source_col, output_col in _CELSIUS_NAMES.items()
        ),
        is_kelvin(greatest(*_CELSIUS_NAMES)).alias("was_kelvin"),
    )


def minute_trends(readings: DataFrame) -> DataFrame:
    """Return the mean temperature and humidity per minute across all governorates."""
    by_minute = readings.groupBy(bucket_start("event_time", MINUTE).alias("bucket"))
    return by_minute.agg(
        avg("main_temp").alias("temperature"), avg("main_humidity").alias("humidity")
    )


def temperature_heatmap(readings: DataFrame) -> DataFrame:
    """Return the mean temperature per governorate and UTC hour of day, based on `recorded_at`."""
    return (
        readings.filter("recorded_at IS NOT NULL AND main_temp IS NOT NULL")
        .groupBy("governorate", utc_hour("recorded_at").alias("hour_of_day"))
        .agg(
            F.count("*").alias("reading_count"),
            avg("main_temp").alias("avg_temperature"),
        )
    )


def latency_percentiles(readings: DataFrame) -> DataFrame:
    """Return approximate latency percentiles and exact freshness SLO compliance per processing date and partition."""
    latency = seconds_between("recorded_at", "processed_at")
    slo_share_col = f"share_under_{FRESHNESS_SLO_SECONDS}s"
    return (
        readings.filter("recorded_at IS NOT NULL")
        .groupBy(utc_date("processed_at").alias("processed_date"), "kafka_partition")
        .agg(
            F.count("*").alias("reading_count"),
            (count_if(latency < FRESHNESS_SLO_SECONDS) / F.count("*")).alias(
                slo_share_col
            ),
            percentiles(latency).alias("percentiles"),
        )
        .selectExpr("* EXCEPT (percentiles)", *percentile_columns("percentiles"))
    )


def register_views(readings: DataFrame) -> None:
    """Register the main temporary views and the `kelvin_to_celsius` function for use in `spark.sql`."""
    views = {
        "readings_celsius": convert_to_celsius(readings),
        "latest_weather": latest_weather(readings),
        "partition_stats": partition_stats(readings),
        "governorate_temperature_stats": temperature_stats(readings),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    readings.sparkSession.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION kelvin_to_celsius(kelvin double) RETURNS double "
        f"RETURN round(kelvin - {ZERO_CELSIUS_IN_KELVIN}, 2)"
    )
