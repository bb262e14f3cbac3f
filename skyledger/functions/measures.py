"""Column expressions for cleaning measurements and converting units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, when

# Sentinel that providers use for missing measurements in the history files.
FILL_VALUE = -999

ZERO_CELSIUS_IN_KELVIN = 273.15
# Air temperatures are never this high in Celsius or this low in Kelvin, so the unit can be inferred.
KELVIN_THRESHOLD = 150


def without_fill(value: Column | str) -> Column:
    """Replace the providers' fill value with null."""
    return nullif(value, lit(FILL_VALUE))


def is_kelvin(temperature: Column) -> Column:
    """Check whether a temperature is high enough that it must be in Kelvin. Returns false for null."""
    return coalesce(temperature > KELVIN_THRESHOLD, lit(False))


def kelvin_to_celsius(temperature: Column) -> Column:
    """Convert Kelvin to Celsius, rounded to two decimal places."""
    return F.round(temperature - ZERO_CELSIUS_IN_KELVIN, 2)


def as_celsius(temperature: Column) -> Column:
    """Normalize a Kelvin or Celsius temperature to Celsius."""
    return when(is_kelvin(temperature), kelvin_to_celsius(temperature)).otherwise(
        temperature
    )
