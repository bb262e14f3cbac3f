"""Temperature anomalies of live readings relative to historical batch data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, month

from skyledger.analytics.observations import select_observations
from skyledger.functions.times import utc_date
from skyledger.warehouse.datasets import WEATHER
from skyledger.warehouse.silver import with_governorate


def live_anomalies(
    readings: DataFrame, weather: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compare each UTC day's mean live temperature with the historical mean for its governorate and calendar month.

    Live place names are resolved to governorates in the same way as cities in the weather files. Both
    sides are aggregated before the join: live readings by day, historical data by month.
    """
    normals_df = (
        select_observations(weather, "temperature")
        .groupBy("governorate", month("moment").alias("month"))
        .agg(
            count("temperature").alias("days"),
            avg("temperature").alias("normal_temperature"),
        )
    )
    live_daily_df = readings.groupBy(
        col("governorate").alias("city"), utc_date("event_time").alias("event_date")
    ).agg(count("*").alias("reading_count"), avg("main_temp").alias("live_temperature"))
    return (
        with_governorate(live_daily_df, aliases, WEATHER)
        .withColumn("month", month("event_date"))
        .join(normals_df, ["governorate", "month"], "left")
        .selectExpr(
            "city AS governorate",
            "event_date",
            "reading_count",
            "live_temperature",
            "coalesce(days, 0) AS history_days",
            "normal_temperature",
            "live_temperature - normal_temperature AS anomaly",
        )
    )
