"""Category columns for the fact tables. The fill value is bucketed like any other very low number."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from skyledger.functions.bands import bucketize

UNKNOWN = "Unknown"

# Alternating category labels and thresholds. The first two are indexes; the rest use °C, % and mm per day.
AIR_QUALITY_BANDS = (
    "Good",
    1,
    "Fair",
    2,
    "Moderate",
    3,
    "Poor",
    4,
    "Very Poor",
    5,
    UNKNOWN,
)
UV_INDEX_BANDS = ("Low", 2, "Moderate", 5, "High", 7, "Very High", 10, "Extreme")
TEMPERATURE_BANDS = ("Cold", 10, "Mild", 20, "Warm", 30, "Hot")
HUMIDITY_BANDS = ("Dry", 30, "Comfortable", 60, "Humid")
PRECIPITATION_BANDS = ("Light Rain", 2.5, "Moderate Rain", 10, "Heavy Rain")


def air_quality(index: Column) -> Column:
    """Categorize an air quality index. Upper bounds are inclusive."""
    return bucketize(index, AIR_QUALITY_BANDS, upper_inclusive=True, missing=UNKNOWN)


def uv_index(index: Column) -> Column:
    """Categorize a UV index. Upper bounds are inclusive."""
    return bucketize(index, UV_INDEX_BANDS, upper_inclusive=True, missing=UNKNOWN)


def temperature(celsius: Column) -> Column:
    """Categorize a daily mean temperature. Lower bounds are inclusive."""
    return bucketize(celsius, TEMPERATURE_BANDS, missing=UNKNOWN)


def humidity(percent: Column) -> Column:
    """Categorize relative humidity. Lower bounds are inclusive."""
    return bucketize(percent, HUMIDITY_BANDS, missing=UNKNOWN)


def precipitation(millimetres: Column) -> Column:
    """Categorize daily precipitation. Only a value of exactly 0 maps to 'No Rain'."""
    return when(millimetres == 0, "No Rain").otherwise(
        bucketize(millimetres, PRECIPITATION_BANDS, missing=UNKNOWN)
    )
