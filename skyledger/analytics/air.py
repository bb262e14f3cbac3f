"""Reports on historical hourly air quality data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    struct,
    trunc,
    when,
    year,
)

from skyledger.analytics.observations import select_observations
from skyledger.functions.statistics import percentile_columns, percentiles
from skyledger.warehouse import categories
from skyledger.warehouse.datasets import AIR

POLLUTANTS = tuple(name for name in AIR.measures if name != "aqi")
MONITORED_POLLUTANTS = ("pm2_5", "pm10", "no2", "o3")


def monthly_air_quality(air: DataFrame) -> DataFrame:
    """Compute hours per AQI category, mean concentrations and the earliest PM2.5 peak by governorate and month."""
    hourly_df = select_observations(air, "aqi", *MONITORED_POLLUTANTS).withColumn(
        "category", categories.air_quality(col("aqi"))
    )
    category_counts = (
        count_if(col("category") == label).alias(
            f"{label.lower().replace(' ', '_')}_hours"
        )
        for label in categories.AIR_QUALITY_BANDS[::2]
    )
    peak_sort_key = when(col("pm2_5").isNotNull(), struct(-col("pm2_5"), "moment"))
    return hourly_df.groupBy(
        "governorate", trunc("moment", "month").alias("month_start")
    ).agg(
        count("*").alias("hour_count"),
        *category_counts,
        *(avg(name).alias(f"avg_{name}") for name in MONITORED_POLLUTANTS),
        F.max("pm2_5").alias("max_pm2_5"),
        min_by("moment", peak_sort_key).alias("peak_time"),
    )


def pollutant_percentiles(air: DataFrame) -> DataFrame:
    """Compute the exact count and maximum, and approximate percentiles, by governorate, year and pollutant."""
    agg_exprs = (
        struct(count(name), F.max(name), percentiles(name)).alias(name)
        for name in POLLUTANTS
    )
    group_keys = ["governorate", "obs_year"]
    return (
        select_observations(air, *POLLUTANTS)
        .groupBy("governorate", year("moment").alias("obs_year"))
        .agg(*agg_exprs)
        .unpivot(group_keys, None, "pollutant", "figures")
        .select(*group_keys, "pollutant", "figures.*")
        .toDF(*group_keys, "pollutant", "value_count", "max_value", "percentiles")
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (percentiles)", *percentile_columns("percentiles"))
    )
