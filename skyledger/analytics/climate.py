"""Reports on historical daily weather data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    datediff,
    expr,
    first,
    month,
    try_divide,
    unix_date,
    when,
    year,
)

from skyledger.analytics.observations import CLIMATE_MEASURES, select_observations
from skyledger.functions.statistics import pooled_mean
from skyledger.operators.clustering import cluster
from skyledger.operators.ranking import add_ranks
from skyledger.warehouse.datasets import WEATHER
from skyledger.warehouse.dimensions import FIRST_DAY, LAST_DAY, with_region

DAYS_PER_DECADE = 3652.5
# Minimum date span to fit a trend, and minimum number of complete days to assign a climate zone.
TREND_MIN_SPAN_DAYS = 730
ZONE_MIN_DAYS = 30


def regional_comparison(weather: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute day-weighted yearly means per region, along with each year's national mean temperature."""
    yearly_df = (
        select_observations(weather, *CLIMATE_MEASURES)
        .groupBy("governorate", year("moment").alias("obs_year"))
        .agg(
            count("*").alias("days"),
            *(
                expr(f"{agg}({name}) AS {name}_{agg}")
                for name in CLIMATE_MEASURES
                for agg in ("sum", "count")
            ),
        )
    )
    regional_df = (
        with_region(yearly_df, regions)
        .groupBy("region_name", "obs_year")
        .agg(
            count("*").alias("governorate_count"),
            F.sum("days").alias("day_count"),
            *(
                pooled_mean(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
                for name in CLIMATE_MEASURES
            ),
            F.sum("temperature_sum").alias("degrees"),
            F.sum("temperature_count").alias("values"),
        )
    )
    year_window = Window.partitionBy("obs_year")
    national_mean = try_divide(
        F.sum("degrees").over(year_window), F.sum("values").over(year_window)
    )
    return regional_df.withColumn("country_temperature", national_mean).drop(
        "degrees", "values"
    )


def yearly_ranking(weather: DataFrame) -> DataFrame:
    """Rank governorates within each year by temperature, precipitation and wind speed (1 is the highest)."""
    yearly_df = (
        select_observations(weather, "temperature", "precipitation", "wind_speed")
        .groupBy("governorate", year("moment").alias("obs_year"))
        .agg(
            count("*").alias("day_count"),
            avg("temperature").alias("avg_temperature"),
            F.sum("precipitation").alias("total_precipitation"),
            avg("wind_speed").alias("avg_wind_speed"),
        )
    )
    rank_metrics = {
        "heat_rank": "avg_temperature",
        "rain_rank": "total_precipitation",
        "wind_rank": "avg_wind_speed",
    }
    return add_ranks(
        yearly_df,
        {rank: -col(metric) for rank, metric in rank_metrics.items()},
        within=["obs_year"],
    )


def year_over_year(weather: DataFrame) -> DataFrame:
    """Compare monthly temperature and precipitation with the same month exactly one year earlier."""
    monthly_df = (
        select_observations(weather, "temperature", "precipitation")
        .groupBy(
            "governorate",
            year("moment").alias("obs_year"),
            month("moment").alias("obs_month"),
        )
        .agg(
            count("*").alias("day_count"),
            avg("temperature").alias("avg_temperature"),
            F.sum("precipitation").alias("total_precipitation"),
        )
    )
    prior_year_window = (
        Window.partitionBy("governorate", "obs_month")
        .orderBy("obs_year")
        .rangeBetween(-1, -1)
    )
    comparison_df = monthly_df.withColumns(
        {
            "previous_temperature": first("avg_temperature").over(prior_year_window),
            "previous_precipitation": first("total_precipitation").over(
                prior_year_window
            ),
        }
    )
    return comparison_df.selectExpr(
        "*",
        "round(avg_temperature - previous_temperature, 6) AS temperature_change",
        "round(total_precipitation - previous_precipitation, 6) AS precipitation_change",
    )


def category_days(weather: DataFrame) -> DataFrame:
    """Compute the count and share of days in each weather fact category by governorate and year."""
    category_exprs = {
        column.removesuffix("_category"): categorize(col(measure))
        for column, (categorize, measure) in WEATHER.fact_categories.items()
    }
    counts_df = (
        weather.withColumns({"obs_year": year("obs_date"), **category_exprs})
        .unpivot(
            ["governorate", "obs_year"], list(category_exprs), "aspect", "category"
        )
        .groupBy("governorate", "obs_year", "aspect", "category")
        .agg(count("*").alias("day_count"))
    )
    total_days = F.sum("day_count").over(
        Window.partitionBy("governorate", "obs_year", "aspect")
    )
    return counts_df.withColumn("day_share", col("day_count") / total_days)


def warming_trend(weather: DataFrame) -> DataFrame:
    """Compute each governorate's deseasonalized least-squares temperature trend per decade.

    Anomalies are relative to the calendar month's mean, so the co-moment of date and anomaly is the sum of the
    within-month co-moments of date and temperature. This takes one pass and avoids joining monthly means to daily rows.
    """
    daily_df = select_observations(weather, "temperature").filter(
        col("moment").between(FIRST_DAY, LAST_DAY) & col("temperature").isNotNull()
    )
    epoch_day = unix_date("moment").cast("bigint")
    monthly_df = daily_df.groupBy("governorate", month("moment")).agg(
        count("*").alias("days"),
        F.min("moment").alias("first_date"),
        F.max("moment").alias("last_date"),
        F.sum("temperature").alias("degrees"),
        F.sum(epoch_day).alias("day_sum"),
        F.sum(epoch_day * epoch_day).alias("day_squares"),
        (covar_pop(epoch_day, "temperature") * count("*")).alias("co_moment"),
    )
    day_count = F.sum("days")
    sum_sq_deviations = (
        F.sum("day_squares") * day_count - F.sum("day_sum") * F.sum("day_sum")
    ) / day_count
    has_min_span = (
        datediff(F.max("last_date"), F.min("first_date")) >= TREND_MIN_SPAN_DAYS
    )
    return monthly_df.groupBy("governorate").agg(
        day_count.alias("day_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        pooled_mean("degrees", "days").alias("mean_temperature"),
        when(
            has_min_span,
            try_divide(F.sum("co_moment"), sum_sq_deviations) * DAYS_PER_DECADE,
        ).alias("trend_per_decade"),
    )


def climate_zones(
    weather: DataFrame, regions: DataFrame, num_zones: int = 5
) -> DataFrame:
    """Cluster governorates by their mean climate and return each one's `zone` and region."""
    feature_cols = [f"avg_{name}" for name in CLIMATE_MEASURES]
    features_df = (
        select_observations(weather, *CLIMATE_MEASURES)
        .dropna()
        .groupBy("governorate")
        .agg(
            count("*").alias("days"),
            *(
                avg(name).alias(alias)
                for name, alias in zip(CLIMATE_MEASURES, feature_cols)
            ),
        )
        .filter(col("days") >= ZONE_MIN_DAYS)
    )
    clustered_df = with_region(cluster(features_df, feature_cols, num_zones), regions)
    return clustered_df.selectExpr(
        "governorate", "region_name", *feature_cols, "`group` AS zone", "distance"
    )
