"""Extreme weather alert rules, shared by the alert stream and the dashboard."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, when

# Alert thresholds in degrees Celsius and m/s, and the weather conditions that always trigger an alert.
HEAT_THRESHOLD = 40
COLD_THRESHOLD = 5
WIND_THRESHOLD = 15
ALERT_WEATHER_CONDITIONS = ("Rain", "Thunderstorm", "Snow")

ALERT_MEASURES = ("main_temp", "wind_speed", "weather_main")


def is_extreme() -> Column:
    """Return a predicate for readings that match any alert rule. Thresholds are exclusive and nulls never match."""
    return reduce(or_, _alert_rules().values())


def alerts_of(readings: DataFrame) -> DataFrame:
    """Return one alert per extreme reading, with the matching rules listed in `reasons`."""
    reasons = array_compact(
        array(
            *(when(condition, reason) for reason, condition in _alert_rules().items())
        )
    )
    return readings.filter(is_extreme()).select(
        "governorate", "event_time", *ALERT_MEASURES, reasons.alias("reasons")
    )


def _alert_rules() -> dict[str, Column]:
    return {
        "heat": col("main_temp") > HEAT_THRESHOLD,
        "cold": col("main_temp") < COLD_THRESHOLD,
        "wind": col("wind_speed") > WIND_THRESHOLD,
        "condition": col("weather_main").isin(*ALERT_WEATHER_CONDITIONS),
    }
