"""Temperature and PM2.5 forecasts, each returned with a naive baseline and the actual values."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    month,
    sequence,
)

from skyledger.analytics.observations import select_observations
from skyledger.functions.times import HOUR, timestamp_ntz_literal
from skyledger.operators.lags import with_hourly_lags
from skyledger.operators.regression import fit_per_group
from skyledger.sources.workspace import materialize
from skyledger.warehouse.dimensions import FIRST_DAY

# Round forecasts to hide floating-point differences caused by the summation order across tasks.
FORECAST_DECIMALS = 3
MIN_TRAINING_DAYS = 30

# Ridge penalties. Fitting a location's intercept takes a month of data, seasonality a year and the trend a decade.
_TEMPERATURE_PENALTIES = {
    "level": 0.01,
    "years": 18000,
    "sin_1": 20,
    "cos_1": 20,
    "sin_2": 1000,
    "cos_2": 1000,
}

# PM2.5 forecast horizon and lag features. Lags are in hours before the target time.
DUST_HORIZON_HOURS = 6
_DUST_LAG_HOURS = {
    "baseline": DUST_HORIZON_HOURS,
    "dust_7": 7,
    "dust_12": 12,
    "dust_24": 24,
}
_DUST_PENALTIES = {
    "level": 20,
    **{f"log_{name}": 50 for name in _DUST_LAG_HOURS},
    **dict.fromkeys(("sin_1", "cos_1", "sin_2", "cos_2"), 50),
}


def forecast_temperature(weather: DataFrame, year: int) -> DataFrame:
    """Forecast each governorate's daily mean temperature for a year, training on earlier years.

    The model has an intercept, a linear trend and two annual harmonics. `baseline` is the calendar month's mean.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    daily_df = select_observations(weather, "temperature").filter(
        "temperature IS NOT NULL"
    )
    train_df = materialize(
        daily_df.filter((col("moment") >= FIRST_DAY) & (col("moment") < year_start))
    )

    def with_features(df: DataFrame) -> DataFrame:
        trend_df = df.withColumn("years", datediff("moment", lit(year_start)) / 365.25)
        return trend_df.withColumns({"level": lit(1), **_fourier_terms("years")})

    # The pooled trend is confounded: locations with longer histories may simply be warmer or colder.
    models = fit_per_group(
        with_features(train_df),
        "governorate",
        "temperature",
        _TEMPERATURE_PENALTIES,
        ["years"],
    )
    future_df = (
        train_df.groupBy("governorate", month("moment").alias("month"))
        .agg(count("*").alias("days"), avg("temperature").alias("normal"))
        .groupBy("governorate")
        .agg(
            F.sum("days").alias("days"),
            expr("map_from_entries(collect_list(struct(month, normal))) AS normals"),
        )
        .filter(col("days") >= MIN_TRAINING_DAYS)
        .withColumn("moment", explode(sequence(lit(year_start), lit(year_end))))
        .selectExpr("governorate", "moment", "normals[month(moment)] AS baseline")
    )
    return (
        models.predict(with_features(future_df), "predicted")
        .join(
            daily_df.filter(col("moment").between(year_start, year_end)),
            ["governorate", "moment"],
            "left",
        )
        .selectExpr(
            "governorate",
            "moment AS obs_date",
            f"round(predicted, {FORECAST_DECIMALS}) AS forecast",
            "baseline",
            "temperature AS actual",
        )
    )


def forecast_dust(air: DataFrame, learn_before: datetime) -> DataFrame:
    """Forecast PM2.5 with a six-hour horizon for every hour from `learn_before` onwards.

    The model predicts the multiplicative change in PM2.5 from the time of day and lagged values.
    `baseline` is the persistence (no change) forecast; hours without a baseline are dropped.
    """
    pm25_df = select_observations(air, "pm2_5").filter("pm2_5 IS NOT NULL")
    obs_time = col("moment")
    cutoff = timestamp_ntz_literal(learn_before)
    features_df = _with_dust_features(pm25_df.filter(obs_time < cutoff))
    train_df = features_df.withColumn(
        "change", _log_dust("pm2_5") - col("log_baseline")
    )
    models = fit_per_group(train_df, "governorate", "change", _DUST_PENALTIES)

    scoring_df = pm25_df.filter(
        obs_time
        >= timestamp_ntz_literal(learn_before - max(_DUST_LAG_HOURS.values()) * HOUR)
    )
    return models.predict(
        _with_dust_features(scoring_df).filter(obs_time >= cutoff), "change"
    ).selectExpr(
        "governorate",
        "moment AS obs_time",
        f"round(greatest(expm1(log_baseline + change), 0), {FORECAST_DECIMALS}) AS forecast",
        "baseline",
        "pm2_5 AS actual",
    )


def _with_dust_features(df: DataFrame) -> DataFrame:
    lagged_df = with_hourly_lags(
        df, "governorate", "moment", "pm2_5", _DUST_LAG_HOURS
    ).filter("baseline IS NOT NULL")
    log_features = {
        f"log_{name}": _log_dust(f"coalesce({name}, baseline)")
        for name in _DUST_LAG_HOURS
    }
    return lagged_df.withColumns(
        {"level": lit(1), **log_features, **_fourier_terms("hour(moment) / 24")}
    )


def _log_dust(value: str) -> Column:
    """Return log1p of a concentration, treating negative, null and non-finite values as 0."""
    return expr(f"IF({value} > 0 AND {value} < double('inf'), log1p({value}), 0)")


def _fourier_terms(cycles: str) -> dict[str, Column]:
    """Return sine and cosine features for the first two harmonics of a cycle."""
    return {
        f"{func}_{n}": expr(f"{func}({2 * n} * pi() * {cycles})")
        for n in (1, 2)
        for func in ("sin", "cos")
    }
