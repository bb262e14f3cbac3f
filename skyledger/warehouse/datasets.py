"""Definitions of the three datasets, which configure the shared load logic."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from skyledger.functions.times import DAY, HOUR
from skyledger.sources.csv_files import is_csv
from skyledger.warehouse import categories


@dataclass(frozen=True, eq=False)
class Dataset:
    """Configuration for one historical dataset, from its source CSV files to its fact table.

    Source files have `file_word` in their name. Each CSV line contains the `leading_fields`, the
    `measures` (bronze name: silver name) and the `trailing_fields`. `time_sql` computes a bronze row's
    observation time, or null if it is invalid, and `step` is the interval between observations.
    `fact_categories` maps each category column to its categorization function and input measure.
    """

    name: str
    file_word: str
    leading_fields: Mapping[str, str]
    measures: Mapping[str, str]
    time_column: str
    time_sql: str
    step: timedelta
    fact_key: str
    fact_categories: Mapping[str, tuple[Callable[[Column], Column], str]]
    trailing_fields: Mapping[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> dict[str, str]:
        """The CSV schema as a mapping of column name to type, in file order."""
        return {
            **self.leading_fields,
            **dict.fromkeys(self.measures, "double"),
            **self.trailing_fields,
        }

    @property
    def key(self) -> list[str]:
        """The natural key columns of the silver table."""
        return ["governorate", self.time_column]

    def owns_file(self) -> Column:
        """Build a predicate on `file_name` that matches this dataset's files. A file may match several datasets."""
        return is_csv() & col("file_name").contains(self.file_word)


# Measures map the providers' column names, in file order, to the names used in silver and downstream.
AIR = Dataset(
    name="air",
    file_word="air_pollution",
    leading_fields={"city": "string", "obs_time": "timestamp_ntz"},
    measures={
        "aqi": "air_quality_index",
        "co": "carbon_monoxide",
        "no1": "nitrogen_monoxide",
        "no2": "nitrogen_dioxide",
        "o3": "ozone",
        "so2": "sulfur_dioxide",
        "pm2_5": "particulate_matter_2_5",
        "pm10": "particulate_matter_10",
        "nh3": "ammonia",
    },
    time_column="obs_time",
    time_sql="obs_time",
    step=HOUR,
    fact_key="air_pollution_key",
    fact_categories={
        "air_quality_category": (categories.air_quality, "air_quality_index")
    },
)

SOLAR = Dataset(
    name="solar",
    file_word="solar_energy",
    leading_fields={"yr": "int", "mo": "int", "dy": "int", "hr": "int"},
    measures={
        "allsky_sfc_sw_dwn": "all_sky_surface_shortwave_downward",
        "clrsky_sfc_sw_dwn": "clear_sky_surface_shortwave_downward",
        "allsky_sfc_sw_dni": "all_sky_surface_shortwave_direct_normal",
        "allsky_sfc_sw_diff": "all_sky_surface_shortwave_diffuse",
        "allsky_sfc_par_tot": "all_sky_surface_par_total",
        "clrsky_sfc_par_tot": "clear_sky_surface_par_total",
        "allsky_sfc_uva": "all_sky_surface_uva",
        "allsky_sfc_uvb": "all_sky_surface_uvb",
        "allsky_sfc_uv_index": "all_sky_surface_uv_index",
    },
    trailing_fields={"city": "string"},
    time_column="obs_time",
    time_sql="IF(yr BETWEEN 1 AND 9999, try_make_timestamp_ntz(yr, mo, dy, hr, 0, 0), NULL)",
    step=HOUR,
    fact_key="solar_energy_key",
    fact_categories={
        "uv_index_category": (categories.uv_index, "all_sky_surface_uv_index")
    },
)

WEATHER = Dataset(
    name="weather",
    file_word="weather",
    leading_fields={"city": "string", "obs_date": "date"},
    measures={
        "t2m": "temperature_2m_mean",
        "t2mdew": "temperature_2m_dew_point",
        "t2mwet": "temperature_2m_wet_bulb",
        "ts": "earth_skin_temperature",
        "t2m_range": "temperature_2m_range",
        "t2m_max": "temperature_2m_maximum",
        "t2m_min": "temperature_2m_minimum",
        "qv2m": "specific_humidity_2m",
        "rh2m": "relative_humidity_2m",
        "prectotcorr": "precipitation_corrected",
        "ps": "surface_pressure",
        "ws10m": "wind_speed_10m_mean",
        "ws10m_max": "wind_speed_10m_maximum",
        "ws10m_min": "wind_speed_10m_minimum",
    },
    time_column="obs_date",
    time_sql="obs_date",
    step=DAY,
    fact_key="weather_key",
    fact_categories={
        "temperature_category": (categories.temperature, "temperature_2m_mean"),
        "humidity_category": (categories.humidity, "relative_humidity_2m"),
        "precipitation_category": (categories.precipitation, "precipitation_corrected"),
    },
)

DATASETS = (AIR, SOLAR, WEATHER)
