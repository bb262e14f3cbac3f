"""Tests for approximations, forecasts and climate zones, which have no exact SQL reference result."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from skyledger.analytics import climate, forecasts
from skyledger.functions.statistics import PERCENTILES
from skyledger.plans import panels, reports
from skyledger.plans.sql import with_shared_ctes
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_dicts,
    run_sql,
    collect_tuples,
)

WEATHER_SCHEMA = "governorate string, obs_date date, temperature_2m_mean double"
AIR_SCHEMA = "governorate string, obs_time timestamp_ntz, particulate_matter_2_5 double"


def values_by_group(folder, query):
    groups = defaultdict(list)
    for *key, value in collect_tuples(run_sql(folder, with_shared_ctes(query))):
        groups[tuple(key)].append(value)
    return groups


def assert_percentiles_within_one_percent(row, values):
    for name, quantile in PERCENTILES.items():
        assert row[name] in values
        assert sum(value <= row[name] for value in values) >= (quantile - 0.01) * len(
            values
        )
        assert sum(value < row[name] for value in values) <= (quantile + 0.01) * len(
            values
        )


def compute_relative_mae(df):
    scored_df = df.dropna(subset=["baseline", "actual"])
    return scored_df.selectExpr(
        "avg(abs(forecast - actual)) / avg(abs(baseline - actual))"
    ).first()[0]


def generate_seasonal_temperatures(place, start_date, num_days, warming_per_day=0.0):
    days = (start_date + timedelta(offset) for offset in range(num_days))
    return [
        (
            place,
            day,
            20
            - 8 * math.cos(day.toordinal() * math.tau / 365.25)
            + warming_per_day * offset,
        )
        for offset, day in enumerate(days)
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "rough"], indirect=True)
def test_approx_pollutant_percentiles_are_within_tolerance(spark, folder):
    reference_values = values_by_group(
        folder,
        """SELECT governorate, year(obs_time), pollutant, level
           FROM measured_air UNPIVOT (level FOR pollutant IN (co, no1, no2, o3, so2, pm2_5, pm10, nh3))""",
    )
    for row in collect_dicts(reports.pollutant_percentiles_approx(spark, folder)):
        values = reference_values.pop(
            (row["governorate"], row["obs_year"], row["pollutant"])
        )
        assert (row["value_count"], row["max_value"]) == (len(values), max(values))
        assert_percentiles_within_one_percent(row, values)
    assert not reference_values


@pytest.mark.parametrize("folder", ["sf0.1", "rough"], indirect=True)
def test_approx_latency_percentiles_are_within_tolerance(spark, folder):
    reference_values = values_by_group(
        folder,
        """SELECT processed_at::DATE, kafka_partition, (epoch_us(processed_at) - epoch_us(recorded_at)) / 1e6
           FROM weather_readings WHERE recorded_at IS NOT NULL""",
    )
    for row in collect_dicts(panels.latency_percentiles_approx(spark, folder)):
        values = reference_values.pop((row["processed_date"], row["kafka_partition"]))
        assert row["reading_count"] == len(values)
        assert row["share_under_30s"] == pytest.approx(
            sum(value < 30 for value in values) / len(values)
        )
        assert_percentiles_within_one_percent(row, values)
    assert not reference_values


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "rough"], indirect=True)
def test_dust_forecast_beats_persistence_baseline_on_holdout(spark, folder):
    forecast_df = reports.air_quality_forecast(spark, folder)
    baseline_sql = """
        SELECT a.governorate, a.obs_time, earlier.pm2_5 AS baseline, a.pm2_5 AS actual
        FROM measured_air a
        JOIN measured_air earlier
          ON earlier.governorate = a.governorate AND earlier.obs_time = a.obs_time - INTERVAL 6 HOUR
        WHERE a.obs_time >= TIMESTAMP '2025-07-01' AND baseline IS NOT NULL AND actual IS NOT NULL
    """
    assert_matches_sql(
        forecast_df.drop("forecast"), folder, with_shared_ctes(baseline_sql)
    )
    assert forecast_df.filter(
        "forecast IS NULL OR forecast NOT BETWEEN 0 AND 10000"
    ).isEmpty()
    assert compute_relative_mae(forecast_df) < 0.7


def test_temperature_forecast_excludes_target_year_from_training(spark):
    history = generate_seasonal_temperatures(
        "ABER", date(2024, 1, 1), 366
    ) + generate_seasonal_temperatures("BRIEF", date(2024, 1, 1), 30)
    history += generate_seasonal_temperatures("TOO BRIEF", date(2024, 1, 1), 29) + [
        ("TOO BRIEF", date(2023, 1, 1), -999.0)
    ]
    ignored = [
        ("ABER", date(2025, 1, 1), 500.0),
        ("ABER", date(1980, 1, 1), 500.0),
        ("ABER", date(2023, 1, 1), None),
    ]
    original, perturbed = (
        collect_tuples(
            forecasts.forecast_temperature(
                make_df(spark, WEATHER_SCHEMA, rows), 2025
            ).drop("baseline", "actual")
        )
        for rows in (history, history + ignored)
    )
    assert original == perturbed
    expected = generate_seasonal_temperatures(
        "ABER", date(2025, 1, 1), 365
    ) + generate_seasonal_temperatures("BRIEF", date(2025, 1, 1), 365)
    assert original == [
        (place, day, pytest.approx(value, abs=1.5)) for place, day, value in expected
    ]


def test_dust_forecast_ignores_readings_less_than_six_hours_old(spark):
    start = datetime(2025, 6, 28)
    readings = [
        ("ABER", start + timedelta(hours=offset), float(offset % 24 - 2))
        for offset in range(120)
    ]
    spike_ts = datetime(2025, 7, 1, 12)
    df = make_df(spark, AIR_SCHEMA, readings)
    spiked_df = make_df(
        spark,
        AIR_SCHEMA,
        [
            (place, ts, 900.0 if ts == spike_ts else value)
            for place, ts, value in readings
        ],
    )
    original, perturbed = (
        dict(
            collect_tuples(
                forecasts.forecast_dust(air_df, datetime(2025, 7, 1)),
                "obs_time",
                "forecast",
            )
        )
        for air_df in (df, spiked_df)
    )
    assert min(
        ts for ts in original if original[ts] != perturbed[ts]
    ) == spike_ts + timedelta(hours=6)
    assert min(original.values()) >= 0


def test_dust_forecast_falls_back_to_persistence_without_training_data(spark):
    df = make_df(
        spark,
        AIR_SCHEMA,
        [("ABER", datetime(2025, 8, 1, hour), 12.5 + hour) for hour in (0, 6)],
    )
    assert collect_tuples(
        forecasts.forecast_dust(df, datetime(2025, 7, 1)), "forecast", "actual"
    ) == [(12.5, 18.5)]


def test_warming_trend_recovers_slope_regardless_of_offset(spark):
    rows = generate_seasonal_temperatures(
        "ABER", date(1990, 1, 1), 30 * 365, 0.3 / 3652.5
    )
    rows += generate_seasonal_temperatures("BRIEF", date(2020, 1, 1), 730)
    df = make_df(spark, WEATHER_SCHEMA, rows)
    for weather_df in (
        df,
        df.withColumn("temperature_2m_mean", col("temperature_2m_mean") + 100),
    ):
        trends = collect_tuples(
            climate.warming_trend(weather_df), "governorate", "trend_per_decade"
        )
        assert trends == [("ABER", pytest.approx(0.3, abs=0.002)), ("BRIEF", None)]
