"""BI-style star schema reports that join fact tables to their dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, count_distinct, count_if

from skyledger.functions.measures import without_fill


def regional_seasons(
    fact_weather: DataFrame, dim_governorate: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute total days, weekend days and mean temperature by region, season and temperature category."""
    return (
        fact_weather.join(dim_governorate, "governorate_key")
        .join(broadcast(dim_date), "date_key")
        .groupBy("region_name", "season", "temperature_category")
        .agg(
            count("*").alias("day_count"),
            count_if("is_weekend").alias("weekend_days"),
            avg(without_fill("temperature_2m_mean")).alias("avg_temperature"),
        )
    )


def calendar_coverage(observations: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the date dimension rows that have `observations`, with a distinct count of reporting governorates.

    `observations` must have `governorate` and `date_value` columns and may contain duplicates.
    """
    counts_df = observations.groupBy("date_value").agg(
        count_distinct("governorate").alias("governorate_count")
    )
    return dim_date.join(counts_df, "date_value").selectExpr(
        *dim_date.columns, "governorate_count"
    )
