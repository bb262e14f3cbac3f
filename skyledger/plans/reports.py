"""Climate reports and forecasts computed directly from the bronze tables.

Each plan cleans bronze data on the fly and reads only the measures it needs. If a warehouse is available,
pass its silver tables to the functions in `skyledger.analytics` instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    air,
    anomalies,
    climate,
    forecasts,
    profiles,
    solar,
    star,
)
from skyledger.analytics.observations import CLIMATE_MEASURES, SILVER_COLUMN_NAMES
from skyledger.plans.inputs import InputTables
from skyledger.sources.workspace import new_work_dir
from skyledger.warehouse.datasets import AIR, SOLAR, WEATHER, Dataset
from skyledger.warehouse.job import transform
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.silver import current_rows


def climate_performance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key weather, air quality and solar metrics per governorate and year."""
    inputs = InputTables(spark, data_dir)
    weather_df = _build_silver_rows(
        inputs, WEATHER, "temperature", "highest", "lowest", "humidity", "precipitation"
    )
    air_df = _build_silver_rows(inputs, AIR, "aqi", "pm2_5")
    solar_df = _build_silver_rows(inputs, SOLAR, "irradiance", "uv_index")
    return profiles.yearly_overview(weather_df, air_df, solar_df)


def seasonal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather, air quality and solar metrics per governorate and season."""
    inputs = InputTables(spark, data_dir)
    weather_df = _build_silver_rows(
        inputs, WEATHER, "temperature", "humidity", "precipitation"
    )
    return profiles.seasonal_profile(
        weather_df,
        _build_silver_rows(inputs, AIR, "pm2_5"),
        _build_silver_rows(inputs, SOLAR, "irradiance"),
    )


def location_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank governorates as candidate sites by solar irradiance, air quality and thermal comfort."""
    inputs = InputTables(spark, data_dir)
    weather_df = _build_silver_rows(inputs, WEATHER, "temperature")
    return profiles.site_ranking(
        weather_df,
        _build_silver_rows(inputs, AIR, "pm2_5"),
        _build_silver_rows(inputs, SOLAR, "irradiance"),
    )


def weather_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily PM2.5 with temperature, humidity and wind speed for each governorate."""
    inputs = InputTables(spark, data_dir)
    weather_df = _build_silver_rows(
        inputs, WEATHER, "temperature", "humidity", "wind_speed"
    )
    return profiles.dust_correlations(
        weather_df, _build_silver_rows(inputs, AIR, "pm2_5")
    )


def regional_climate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's yearly climate metrics with the national figures."""
    inputs = InputTables(spark, data_dir)
    return climate.regional_comparison(
        _build_silver_rows(inputs, WEATHER, *CLIMATE_MEASURES),
        inputs.table("governorate_regions"),
    )


def regional_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather star schema and count days per region, season and temperature category."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    transform(warehouse, {WEATHER: inputs.bronze(WEATHER)}, inputs.lookups())
    facts_df = warehouse.facts[WEATHER].read()
    return star.regional_seasons(
        facts_df, warehouse.dim_governorate.read(), warehouse.dim_date.read()
    )


def governorate_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank governorates within each year by temperature, precipitation and wind speed."""
    return climate.yearly_ranking(
        _build_silver_rows(InputTables(spark, data_dir), WEATHER, *CLIMATE_MEASURES)
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each governorate's monthly temperature and precipitation with the same month a year earlier."""
    return climate.year_over_year(
        _build_silver_rows(
            InputTables(spark, data_dir), WEATHER, "temperature", "precipitation"
        )
    )


def weather_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days in each temperature, humidity and precipitation category per governorate and year."""
    return climate.category_days(
        _build_silver_rows(
            InputTables(spark, data_dir),
            WEATHER,
            "temperature",
            "humidity",
            "precipitation",
        )
    )


def live_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily mean temperatures from live readings with each governorate's historical monthly baseline."""
    inputs = InputTables(spark, data_dir)
    history_df = _build_silver_rows(inputs, WEATHER, "temperature")
    return anomalies.live_anomalies(
        inputs.table("weather_readings"), history_df, inputs.table("city_aliases")
    )


def climate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each governorate's seasonally adjusted warming trend per decade."""
    return climate.warming_trend(
        _build_silver_rows(InputTables(spark, data_dir), WEATHER, "temperature")
    )


def climate_zone_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster governorates into five climate zones for comparison with the administrative regions."""
    inputs = InputTables(spark, data_dir)
    return climate.climate_zones(
        _build_silver_rows(inputs, WEATHER, *CLIMATE_MEASURES),
        inputs.table("governorate_regions"),
    )


def air_quality_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per air quality category, pollutant levels and peak particulate level by governorate and month."""
    return air.monthly_air_quality(
        _build_silver_rows(
            InputTables(spark, data_dir), AIR, "aqi", *air.MONITORED_POLLUTANTS
        )
    )


def pollutant_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate concentration percentiles for each pollutant, per governorate and year."""
    return air.pollutant_percentiles(
        _build_silver_rows(InputTables(spark, data_dir), AIR, *air.POLLUTANTS)
    )


def solar_potential_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily solar energy, cloud losses and high UV exposure per governorate and calendar month."""
    solar_df = _build_silver_rows(
        InputTables(spark, data_dir),
        SOLAR,
        "irradiance",
        "clear_sky_irradiance",
        "uv_index",
    )
    return solar.solar_potential(solar_df)


def temperature_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast each governorate's daily mean temperature for `year` from the seasonality and trend of prior years."""
    return forecasts.forecast_temperature(
        _build_silver_rows(InputTables(spark, data_dir), WEATHER, "temperature"), year
    )


def air_quality_forecast(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Forecast PM2.5 six hours ahead for each governorate, training on data before `learn_before`."""
    return forecasts.forecast_dust(
        _build_silver_rows(InputTables(spark, data_dir), AIR, "pm2_5"), learn_before
    )


def _build_silver_rows(
    inputs: InputTables, dataset: Dataset, *measures: str
) -> DataFrame:
    required_columns = [SILVER_COLUMN_NAMES[name] for name in measures]
    return current_rows(
        inputs.bronze(dataset), inputs.table("city_aliases"), dataset, required_columns
    )
