"""Reports that combine weather, air quality and solar data.

The datasets are unioned and aggregated once. A row-level join would fan out each daily weather
row across the hourly rows of the other two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide, year

from skyledger.analytics.observations import select_observations
from skyledger.functions.statistics import correlation
from skyledger.functions.times import season
from skyledger.operators.ranking import add_ranks
from skyledger.operators.reshape import union_all
from skyledger.warehouse import categories

COMFORTABLE_CATEGORIES = ("Mild", "Warm")
CORRELATION_MIN_DAYS = 3

_ROW_COUNT_COLUMNS = ("weather_days", "air_hours", "solar_hours")


def yearly_overview(weather: DataFrame, air: DataFrame, solar: DataFrame) -> DataFrame:
    """Compute key metrics from all three datasets by governorate and year."""
    combined_df = _union_sources(
        select_observations(
            weather, "temperature", "highest", "lowest", "humidity", "precipitation"
        ),
        select_observations(air, "aqi", "pm2_5"),
        select_observations(solar, "irradiance", "uv_index"),
    )
    return combined_df.groupBy("governorate", year("day").alias("obs_year")).agg(
        *_row_counts(),
        avg("temperature").alias("avg_temperature"),
        F.max("highest").alias("max_temperature"),
        F.min("lowest").alias("min_temperature"),
        avg("humidity").alias("avg_humidity"),
        F.sum("precipitation").alias("total_precipitation"),
        avg("aqi").alias("avg_aqi"),
        avg("pm2_5").alias("avg_pm2_5"),
        avg("irradiance").alias("avg_irradiance"),
        F.max("uv_index").alias("max_uv_index"),
    )


def seasonal_profile(weather: DataFrame, air: DataFrame, solar: DataFrame) -> DataFrame:
    """Average weather measures, PM2.5 and irradiance by governorate and season across all years."""
    weather_measures = ("temperature", "humidity", "precipitation")
    combined_df = _union_sources(
        select_observations(weather, *weather_measures),
        select_observations(air, "pm2_5"),
        select_observations(solar, "irradiance"),
    )
    avg_exprs = (
        avg(name).alias(f"avg_{name}")
        for name in (*weather_measures, "pm2_5", "irradiance")
    )
    return combined_df.groupBy("governorate", season("day").alias("season")).agg(
        *_row_counts(), *avg_exprs
    )


def site_ranking(weather: DataFrame, air: DataFrame, solar: DataFrame) -> DataFrame:
    """Rank governorates present in all three datasets by irradiance, air quality, comfort and their rank sum."""
    combined_df = _union_sources(
        select_observations(weather, "temperature"),
        select_observations(air, "pm2_5"),
        select_observations(solar, "irradiance"),
    )
    comfortable_days = count_if(
        categories.temperature(col("temperature")).isin(*COMFORTABLE_CATEGORIES)
    )
    sites_df = combined_df.groupBy("governorate").agg(
        avg("irradiance").alias("avg_irradiance"),
        avg("pm2_5").alias("avg_pm2_5"),
        try_divide(comfortable_days, count("temperature")).alias("comfortable_share"),
    )
    criteria = {
        "sun_rank": -col("avg_irradiance"),
        "air_rank": col("avg_pm2_5"),
        "comfort_rank": -col("comfortable_share"),
    }
    return add_ranks(
        add_ranks(sites_df.dropna(), criteria),
        {"overall_rank": expr(" + ".join(criteria))},
    )


def dust_correlations(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Correlate daily mean PM2.5 with same-day temperature, humidity and wind speed for each governorate."""
    daily_pm25_df = (
        select_observations(air, "pm2_5")
        .groupBy("governorate", col("moment").cast("date").alias("moment"))
        .agg(avg("pm2_5").alias("dust"))
    )
    joined_df = (
        select_observations(weather, "temperature", "humidity", "wind_speed")
        .join(daily_pm25_df, ["governorate", "moment"])
        .dropna()
    )
    correlations_df = joined_df.groupBy("governorate").agg(
        count("*").alias("paired_days"),
        correlation("dust", "temperature").alias("temperature_corr"),
        correlation("dust", "humidity").alias("humidity_corr"),
        correlation("dust", "wind_speed").alias("wind_corr"),
    )
    return correlations_df.filter(col("paired_days") >= CORRELATION_MIN_DAYS)


def _union_sources(weather: DataFrame, air: DataFrame, solar: DataFrame) -> DataFrame:
    """Union the three datasets, tagging each row with its `day` and `source` index."""
    return union_all(
        df.selectExpr("* EXCEPT (moment)", "date(moment) AS day", f"{source} AS source")
        for source, df in enumerate((weather, air, solar))
    )


def _row_counts() -> list[Column]:
    return [
        count_if(col("source") == source).alias(name)
        for source, name in enumerate(_ROW_COUNT_COLUMNS)
    ]
