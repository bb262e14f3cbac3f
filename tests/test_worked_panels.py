"""Test every dashboard panel against hand-calculated results for five readings."""

from math import sqrt

import pyarrow.parquet as pq
import pytest

from skyledger.commands import PLANS
from skyledger.plans import panels
from skyledger.plans.inputs import SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, collect_tuples, utc


def timestamp_at(time_of_day):
    return utc(f"2025-11-15 {time_of_day}")


COLUMNS = (
    "reading_id governorate kafka_partition event_time recorded_at processed_at".split()
)
COLUMNS += "main_temp main_temp_min main_temp_max main_humidity main_pressure wind_speed weather_main".split()
READINGS = [
    (
        1,
        "Aber",
        0,
        timestamp_at("06:00"),
        timestamp_at("06:00"),
        timestamp_at("06:00:05"),
        10,
        8,
        12,
        30,
        1000,
        15,
        "rain",
    ),
    (
        2,
        "Aber",
        0,
        timestamp_at("11:30"),
        timestamp_at("11:30"),
        timestamp_at("11:30:10"),
        20,
        18,
        300.15,
        50,
        None,
        5,
        "Rain",
    ),
    (
        3,
        "Aber",
        2,
        timestamp_at("12:00"),
        timestamp_at("12:00"),
        timestamp_at("11:59:59"),
        30,
        None,
        None,
        None,
        1020,
        None,
        "Clear",
    ),
    (
        4,
        "Nook",
        None,
        timestamp_at("05:59"),
        None,
        timestamp_at("06:00"),
        41,
        None,
        None,
        80,
        None,
        1,
        None,
    ),
    (
        5,
        "Nook",
        0,
        timestamp_at("06:00"),
        timestamp_at("07:00"),
        timestamp_at("07:00"),
        21.25,
        None,
        None,
        70,
        None,
        16,
        None,
    ),
]
MESSAGES = [
    (1, 0, None, None, timestamp_at("11:55")),
    (1, 1, None, None, timestamp_at("12:00")),
]

# Plan name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "latest_weather": (
        "governorate event_time main_temp main_humidity",
        [
            ("Aber", timestamp_at("12:00"), 30, None),
            ("Nook", timestamp_at("06:00"), 21.25, 70),
        ],
    ),
    "partition_stats": (
        "",
        [
            (None, 1, 1, timestamp_at("05:59"), timestamp_at("05:59"), 41),
            (0, 3, 2, timestamp_at("06:00"), timestamp_at("11:30"), 51.25 / 3),
            (2, 1, 1, timestamp_at("12:00"), timestamp_at("12:00"), 30),
        ],
    ),
    "governorate_temperature_stats": (
        "",
        [
            (
                "Aber",
                3,
                20,
                8,
                300.15,
                10.0,
                timestamp_at("06:00"),
                timestamp_at("12:00"),
                2,
            ),
            (
                "Nook",
                2,
                31.125,
                None,
                None,
                19.75 / sqrt(2),
                timestamp_at("05:59"),
                timestamp_at("06:00"),
                1,
            ),
        ],
    ),
    "store_metrics": ("", [(5, 2, timestamp_at("05:59"), timestamp_at("12:00"))]),
    "recent_hourly_averages": (
        "governorate bucket recency avg_temperature",
        [
            ("Aber", timestamp_at("12:00"), 1, 30),
            ("Aber", timestamp_at("11:00"), 2, 20),
            ("Aber", timestamp_at("06:00"), 3, 10),
            ("Nook", timestamp_at("06:00"), 1, 21.25),
            ("Nook", timestamp_at("05:00"), 2, 41),
        ],
    ),
    "newest_readings": ("recency reading_id", [(1, 3), (2, 2), (3, 5), (4, 1), (5, 4)]),
    "readings_celsius_view": (
        "temp_c temp_max_c was_kelvin",
        [
            (10, 12, False),
            (20, 27, True),
            (30, None, False),
            (41, None, False),
            (21.25, None, False),
        ],
    ),
    "minute_trends": (
        "",
        [
            (timestamp_at("05:59"), 41, 80),
            (timestamp_at("06:00"), 15.625, 50),
            (timestamp_at("11:30"), 20, 50),
            (timestamp_at("12:00"), 30, None),
        ],
    ),
    "temperature_heatmap": (
        "",
        [
            ("Aber", 6, 1, 10),
            ("Aber", 11, 1, 20),
            ("Aber", 12, 1, 30),
            ("Nook", 7, 1, 21.25),
        ],
    ),
    "latency_percentiles_approx": (
        "kafka_partition reading_count share_under_30s p50 p95 p99",
        [(0, 3, 1, 5, 10, 10), (2, 1, 1, -1, -1, -1)],
    ),
    "dashboard_filter_options": (
        "option_value option_no",
        [("Aber", 1), ("Nook", 2), ("0", 1), ("2", 2)],
    ),
    "current_temperature_map": (
        "reading_id temperature colour",
        [(3, 30, "orange"), (5, 21.25, "green")],
    ),
    "current_condition_tiles": (
        "metric metric_value colour",
        [
            ("main_temp", 30, "orange"),
            ("main_pressure", 1020, "yellow"),
            *(
                (name, None, None)
                for name in (
                    "main_humidity",
                    "wind_speed",
                    "visibility",
                    "clouds_all",
                    "wind_deg",
                )
            ),
        ],
    ),
    "governorate_gauge_levels": (
        "governorate temperature_colour humidity_colour pressure_colour wind_colour",
        [
            ("Aber", "yellow", None, "red", None),
            ("Nook", "green", "green", None, "red"),
        ],
    ),
    "governorate_stats_table": (
        "",
        [
            ("Aber", 30, None, None, 1020, "Clear", timestamp_at("12:00")),
            ("Nook", 21.3, 70, 16, None, None, timestamp_at("07:00")),
        ],
    ),
    "extreme_weather_alerts": ("reading_id", [(2,), (5,)]),
    "condition_distribution": (
        "",
        [(None, 1, 25), ("Clear", 1, 25), ("Rain", 1, 25), ("rain", 1, 25)],
    ),
    "temperature_humidity_series": (
        "metric metric_value",
        [
            *(("Temperature", value) for value in (10, 20, 30)),
            *(("Humidity", value) for value in (30, 50, None)),
        ],
    ),
    "charted_metric_series": (
        "metric metric_value",
        [
            *(("temperature", value) for value in (10, 20, 30, 21.25)),
            *(("humidity", value) for value in (30, 50, None, 70)),
            *(("pressure", value) for value in (1000, None, 1020, None)),
            *(("wind_speed", value) for value in (15, 5, None, 16)),
        ],
    ),
    "temperature_trend_series": (
        "reading_id colour",
        [(1, "blue"), (2, "blue"), (3, "orange"), (5, "blue")],
    ),
    "recent_wind_series": (
        "",
        [
            ("Aber", timestamp_at("11:30"), 5, "yellow"),
            ("Aber", timestamp_at("12:00"), None, None),
        ],
    ),
    "series_legend_summary": (
        "",
        [
            ("Aber", "main_temp", 3, 30, 30, 20, 10, 30, 60),
            ("Aber", "main_humidity", 2, None, 50, 40, 30, 50, 80),
            ("Aber", "main_pressure", 2, 1020, 1020, 1010, 1000, 1020, 2020),
            ("Aber", "wind_speed", 2, None, 5, 10, 5, 15, 20),
            ("Nook", "main_temp", 1, *[21.25] * 6),
            ("Nook", "main_humidity", 1, *[70] * 6),
            ("Nook", "main_pressure", 0, *[None] * 6),
            ("Nook", "wind_speed", 1, *[16] * 6),
        ],
    ),
    "instant_metrics_table": ("", [("Aber", 30, 50, 1020, 5)]),
    "recent_readings_summary": (
        "",
        [("Aber", timestamp_at("12:00"), 30, None, 1020, None, "Clear")],
    ),
    "partition_throughput": (
        "",
        [
            (timestamp_at("06:00"), 0, 1, 3, 1),
            (timestamp_at("07:00"), 0, 1, 3, 1),
            (timestamp_at("11:30"), 0, 1, 3, 1),
            (timestamp_at("11:59"), 2, 1, 1, 1),
        ],
    ),
    "partition_row_counts": ("", [(0, 3, "green"), (2, 1, "green")]),
    "processing_latency": (
        "reading_id latency_seconds colour",
        [(1, 5, "yellow"), (2, 10, "red"), (3, -1, "green"), (5, 0, "green")],
    ),
    "stream_health_monitor": ("", [(2, False, 1, True, 2, timestamp_at("12:00"))]),
    "readings_quality_check": ("", [(1, 2, 25, 20, 30, True, True, False)]),
    "readings_quality_history": (
        "check_time governorate_count total_records max_temp",
        [
            *((timestamp_at(f"{hour:02}:00"), 2, 3, 41) for hour in range(6, 12)),
            *((timestamp_at(f"{hour}:00"), 1, 2, 30) for hour in range(12, 18)),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    rows_by_table = {
        "weather_readings": [dict(zip(COLUMNS, row)) for row in READINGS],
        "topic_messages": MESSAGES,
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if plan.__module__ == panels.__name__]
)
def test_panel_returns_expected_rows(spark, tables, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        collect_tuples(PLANS[name](spark, tables), *columns.split()), expected_rows
    )
