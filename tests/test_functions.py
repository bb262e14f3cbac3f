"""Boundary and edge-case tests for column expressions."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from skyledger.functions import times
from skyledger.functions.bands import bucketize
from skyledger.functions.keys import clean_name, is_full_match, observation_key
from skyledger.functions.measures import as_celsius, without_fill
from skyledger.functions.statistics import correlation
from skyledger.warehouse import categories
from tests.support import make_df, collect_tuples, utc


def apply_column_function(spark, data_type, column_fn, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_tuples(df.select("value", column_fn(col("value")).alias("result")))
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            categories.air_quality,
            {-999: "Good", 1: "Good", 1.01: "Fair", 2: "Fair", 3: "Moderate"}
            | {4: "Poor", 5: "Very Poor", 5.01: "Unknown"},
        ),
        (
            categories.uv_index,
            {
                2: "Low",
                2.01: "Moderate",
                5: "Moderate",
                7: "High",
                10: "Very High",
                10.01: "Extreme",
            },
        ),
        (
            categories.temperature,
            {
                -999: "Cold",
                9.99: "Cold",
                10: "Mild",
                19.99: "Mild",
                20: "Warm",
                30: "Hot",
            },
        ),
        (
            categories.humidity,
            {29.9: "Dry", 30: "Comfortable", 59.9: "Comfortable", 60: "Humid"},
        ),
        (
            categories.precipitation,
            {
                -1: "Light Rain",
                0: "No Rain",
                0.01: "Light Rain",
                2.5: "Moderate Rain",
                10: "Heavy Rain",
            },
        ),
    ],
)
def test_category_boundary_values(spark, rule, expected):
    expected = expected | {None: "Unknown"}
    assert apply_column_function(spark, "double", rule, expected) == expected


@pytest.mark.parametrize(
    "scale", [("low", 1), ("low", 2, "mid", 1, "high"), ("low", 1, "mid", 1, "high")]
)
def test_bucketize_rejects_invalid_scale(spark, scale):
    with pytest.raises(ValueError, match="scale"):
        bucketize(lit(1), scale)


def test_clean_name_trims_spaces_but_not_tabs(spark):
    expected = {" Écluse  ": "ÉCLUSE", "Dune\t": "DUNE\t", "  ": "", None: None}
    assert apply_column_function(spark, "string", clean_name, expected) == expected


def test_is_full_match_rejects_partial_matches(spark):
    expected = {
        "Aber": True,
        "Dune": True,
        "Abergate": False,
        "aber": False,
        "Dune\n": False,
    }
    assert (
        apply_column_function(
            spark, "string", lambda name: is_full_match(name, "Aber|Dune"), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "moment", "text"),
    [
        ("date", date(2024, 2, 29), "2024-02-29-ÉCLUSE"),
        (
            "timestamp_ntz",
            datetime(2024, 2, 29, 5, 0, 0, 250),
            "2024-02-29 05:00:00-ÉCLUSE",
        ),
    ],
)
def test_observation_key_hashes_time_and_place(spark, kind, moment, text):
    keys = apply_column_function(
        spark, kind, lambda value: observation_key(value, lit("ÉCLUSE")), [moment]
    )
    assert keys[moment] == hashlib.md5(text.encode()).hexdigest()


def test_only_kelvin_values_are_converted(spark):
    expected = {301.48: 28.33, 150.0: 150.0, 21.345: 21.345, None: None}
    assert apply_column_function(spark, "double", as_celsius, expected) == expected


def test_fill_value_is_replaced_with_null(spark):
    expected = {-999.0: None, -998.0: -998.0, None: None}
    assert apply_column_function(spark, "double", without_fill, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_time_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    df = make_df(
        spark,
        "at timestamp",
        [(utc("1969-12-31 23:59:59.5"),), (utc("2025-03-09 02:00"),)],
    )
    timestamp_ntz = times.timestamp_ntz_from_epoch(unix_seconds("at"))
    columns = {
        "start": times.bucket_start("at", times.HOUR),
        "end": times.bucket_end("at", times.HOUR),
        "day": times.utc_date("at"),
        "hour": times.utc_hour("at"),
        "clock": timestamp_ntz,
        "hours": times.to_epoch_hour(timestamp_ntz),
    }
    assert collect_tuples(df.withColumns(columns), *columns) == [
        (
            utc("1969-12-31 23:00"),
            utc("1970-01-01"),
            date(1969, 12, 31),
            23,
            datetime(1969, 12, 31, 23, 59, 59),
            -1,
        ),
        (
            utc("2025-03-09 02:00"),
            utc("2025-03-09 02:00"),
            date(2025, 3, 9),
            2,
            datetime(2025, 3, 9, 2),
            483746,
        ),
    ]


def test_monotonic_timestamp_increases_when_clock_is_behind():
    assert (
        times.next_monotonic_timestamp("2999-01-01 00:00:00")
        == "2999-01-01 00:00:00.000001"
    )


def test_correlation_with_constant_is_null(spark):
    df = make_df(
        spark,
        "x double, flat double, falling double",
        [(1, 0.1, 6), (2, 0.1, 4), (3, 0.1, 2)],
    )
    result = df.agg(correlation("x", "flat"), correlation("x", "falling")).first()
    assert tuple(result) == (None, pytest.approx(-1))
