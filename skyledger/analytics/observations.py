"""Silver measures used by the reports, with short aliases and fill values replaced by null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.measures import without_fill
from skyledger.warehouse.datasets import AIR

SILVER_COLUMN_NAMES = {
    "temperature": "temperature_2m_mean",
    "highest": "temperature_2m_maximum",
    "lowest": "temperature_2m_minimum",
    "humidity": "relative_humidity_2m",
    "precipitation": "precipitation_corrected",
    "wind_speed": "wind_speed_10m_mean",
    "irradiance": "all_sky_surface_shortwave_downward",
    "clear_sky_irradiance": "clear_sky_surface_shortwave_downward",
    "uv_index": "all_sky_surface_uv_index",
    **AIR.measures,
}
# The four measures that describe a climate.
CLIMATE_MEASURES = ("temperature", "humidity", "precipitation", "wind_speed")


def select_observations(silver_df: DataFrame, *measures: str) -> DataFrame:
    """Select `governorate`, the observation date or time as `moment`, and the given measures by their aliases."""
    time_col = "obs_date" if "obs_date" in silver_df.columns else "obs_time"
    measure_cols = (
        without_fill(SILVER_COLUMN_NAMES[name]).alias(name) for name in measures
    )
    return silver_df.select("governorate", col(time_col).alias("moment"), *measure_cols)
