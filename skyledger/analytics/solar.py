"""Reports on historical hourly solar radiation data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, month, try_divide

from skyledger.analytics.observations import select_observations

# A UV index above this is 'Very High' or 'Extreme'.
STRONG_UV_THRESHOLD = 7


def solar_potential(solar: DataFrame) -> DataFrame:
    """Compute daily insolation (kWh/m^2), clear-sky ratio and strong UV hours by governorate and calendar month.

    Only days with all 24 hours of both irradiance measures are included, since a missing hour would count as zero.
    """
    has_irradiance = (
        col("irradiance").isNotNull() & col("clear_sky_irradiance").isNotNull()
    )
    daily_df = (
        select_observations(solar, "irradiance", "clear_sky_irradiance", "uv_index")
        .groupBy("governorate", col("moment").cast("date").alias("day"))
        .agg(
            count_if(has_irradiance).alias("hours"),
            F.sum("irradiance").alias("watt_hours"),
            F.sum("clear_sky_irradiance").alias("clear_sky_watt_hours"),
            count_if(col("uv_index") > STRONG_UV_THRESHOLD).alias("strong_uv_hours"),
        )
        .filter("hours = 24")
    )
    daily_kwh = col("watt_hours") / 1000
    return daily_df.groupBy("governorate", month("day").alias("obs_month")).agg(
        count("*").alias("complete_days"),
        avg(daily_kwh).alias("avg_daily_kwh"),
        F.min(daily_kwh).alias("min_daily_kwh"),
        F.max(daily_kwh).alias("max_daily_kwh"),
        try_divide(F.sum("watt_hours"), F.sum("clear_sky_watt_hours")).alias(
            "clear_sky_ratio"
        ),
        F.sum("strong_uv_hours").alias("strong_uv_hours"),
    )
